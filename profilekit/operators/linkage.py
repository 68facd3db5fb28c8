"""Link emails of one data subject through shared identifiers.

Emails are nodes; a login id, phone or cell number shared by two emails
links them. Groups are the connected components of the bipartite graph
email - identifier, found by min-label propagation: each round an
identifier takes the smallest label of its emails, each email the smallest
label of its identifiers, and then the label of that label (pointer
jumping, so long chains shrink by half per round). Rounds stop when no
label changes; the final label is the smallest email of the group.

Every round is two joins and two grouped minimums, each with a map-side
partial step, so an identifier shared by very many emails (or an email with
very many identifiers) is reduced before it is shuffled. Labels are
checkpointed each round to the shared checkpoint folder, which keeps the
plan short and lets a lost executor recompute only the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilekit.operators import parse as P
from profilekit.session import shared_dir

# Identifier leaves that link two emails, with the tag that keeps their values apart.
LINK_LEAVES = {"login.uuid": "login", "phone": "phone", "cell": "cell"}


def identifier_edges(messages: DataFrame) -> DataFrame:
    """Distinct (email, identifier) pairs from kept messages."""
    rows = P.kept_profiles(messages, ["email"], extra_leaves=list(LINK_LEAVES), distinct=False)
    ids = F.array(
        *[
            F.when(
                F.col(path.replace(".", "_")).isNotNull(),
                F.struct(F.lit(tag).alias("kind"), F.col(path.replace(".", "_")).alias("value")),
            )
            for path, tag in LINK_LEAVES.items()
        ]
    )
    return (
        rows.select("email", F.explode(F.array_compact(ids)).alias("ident"))
        .select("email", "ident")
        .distinct()
    )


def smallest_linked(edges: DataFrame) -> DataFrame:
    """``node, label`` for checkpointed edges ``node, via``: the smallest node reachable over shared ``via`` values."""
    labels = edges.select("node").distinct().select("node", F.col("node").alias("label")).checkpoint()
    while True:
        via_label = (
            edges.join(labels, "node")
            .groupBy("via")
            .agg(F.min("label").alias("label"))
        )
        offered = (
            edges.join(via_label, "via")
            .groupBy("node")
            .agg(F.min("label").alias("offer"))
        )
        proposed = labels.join(offered, "node", "left").select(
            "node",
            "label",
            F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label"))).alias("_new"),
        )
        # Pointer jumping: a node also takes its new label's own new label,
        # which halves long chains each round.
        parents = proposed.select(F.col("node").alias("_parent"), F.col("_new").alias("_grand"))
        updated = (
            proposed.join(parents, proposed["_new"] == parents["_parent"], "left")
            .select(
                "node",
                F.least(F.col("_new"), F.coalesce(F.col("_grand"), F.col("_new"))).alias("_next"),
                "label",
            )
            .select(
                "node",
                F.col("_next").alias("label"),
                (F.col("_next") < F.col("label")).alias("_changed"),
            )
            .checkpoint()
        )
        changed = updated.filter(F.col("_changed")).limit(1).count()
        labels = updated.drop("_changed")
        if changed == 0:
            return labels


def connected_emails(messages: DataFrame) -> DataFrame:
    """One row per email: ``subject`` (smallest email of its group) and ``emails`` (group size)."""
    shared_dir(messages.sparkSession)  # makes sure reliable checkpoints have a folder
    # Phone and cell are required, so every kept email has at least one identifier.
    edges = identifier_edges(messages).select(F.col("email").alias("node"), F.col("ident").alias("via")).checkpoint()
    labels = smallest_linked(edges).withColumnRenamed("node", "email")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("emails"))
    return labels.join(sizes, "label").select(
        "email", F.col("label").alias("subject"), "emails"
    )
