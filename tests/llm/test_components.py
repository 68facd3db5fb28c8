"""Connected components of graphs with long chains."""

from __future__ import annotations

from profilekit.llm.components import smallest_reachable


def test_chain_between_two_small_nodes_takes_few_rounds(spark, monkeypatch):
    """Node 1 at one end is the smallest near it for half the chain, and must still learn of node 0 quickly."""
    chain = [1, *range(2, 17), *range(32, 16, -1), 0]
    links = spark.createDataFrame(list(zip(chain, chain[1:])) + [(50, 51), (52, 52)], "a long, b long")
    rounds, is_empty = [], type(links).isEmpty

    def counted(table) -> bool:  # asked once a round
        rounds.append(1)
        assert len(rounds) <= 8
        return is_empty(table)

    monkeypatch.setattr(type(links), "isEmpty", counted)
    got = {r.node: r.label for r in smallest_reachable(links).collect()}
    assert got == dict.fromkeys(chain, 0) | {50: 50, 51: 50}
