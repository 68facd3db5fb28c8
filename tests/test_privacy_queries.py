"""Personal-data queries against DuckDB reference SQL."""

from __future__ import annotations

import pytest

from profilekit.plans import privacy as PR
from tests.compare import assert_same
from tests.conftest import duck

CASES = [
    ("personal_data_register", PR.personal_data_register, PR.PERSONAL_DATA_REGISTER_SQL),
    ("stored_personal_data_scan", PR.stored_personal_data_scan, PR.STORED_PERSONAL_DATA_SCAN_SQL),
    ("personal_data_scan", PR.personal_data_scan, PR.PERSONAL_DATA_SCAN_SQL),
    ("personal_data_purge", PR.personal_data_purge, PR.PERSONAL_DATA_PURGE_SQL),
    ("retention_column_purge", PR.retention_column_purge, PR.RETENTION_COLUMN_PURGE_SQL),
    ("erasure_request_match", PR.erasure_request_match, PR.ERASURE_REQUEST_MATCH_SQL),
    ("message_log_erasure", PR.message_log_erasure, PR.MESSAGE_LOG_ERASURE_SQL),
    ("data_subject_erasure", PR.data_subject_erasure, PR.DATA_SUBJECT_ERASURE_SQL),
    ("subject_access_export", PR.subject_access_export, PR.SUBJECT_ACCESS_EXPORT_SQL),
    ("document_personal_data_scan", PR.document_personal_data_scan, PR.DOCUMENT_PERSONAL_DATA_SCAN_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duck(folder), sql)


def test_minimised_topic_feeds_the_same_profiles(spark, odd):
    """Kept messages and needed columns stay; a second run empties nothing; no needless value is left."""
    from pyspark.sql import functions as F

    from profilekit.operators import minimise as MI
    from profilekit.operators import parse as P
    from profilekit.sources.tables import Tables

    t = Tables(spark, odd)
    needless = MI.needless_leaves(t.retention_rules())
    fed_by_needless = [c for c, leaves in P.FLAT_SOURCES.items() if set(leaves) & set(needless)]
    rewritten = PR.topic_data_minimisation(spark, odd)
    assert rewritten.count() == t.messages().select("topic", "msg_partition", "msg_offset").distinct().count()
    before = P.flat_profiles(t.messages(), text_postcode=True).drop(*fed_by_needless)
    after = P.flat_profiles(rewritten, text_postcode=True).drop(*fed_by_needless)
    assert before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()
    assert P.flat_profiles(t.messages()).select("postcode").exceptAll(P.flat_profiles(rewritten).select("postcode")).isEmpty()
    assert not rewritten.filter(F.size("emptied") > 0).isEmpty()
    assert MI.minimised_messages(rewritten, needless).filter(F.size("emptied") > 0).isEmpty()


def test_nothing_of_an_erased_person_stays(spark, sf_small, monkeypatch):
    from pyspark.sql import functions as F

    from profilekit.operators import subjects as SU
    from profilekit.session import run_dir
    from profilekit.sources.topic import read_messages

    out = run_dir(spark, "erasure-test")
    monkeypatch.setattr(PR, "run_dir", lambda spark, job: out)
    result = PR.data_subject_erasure(spark, sf_small)
    assert result.filter("messages > 0").count() > 0
    idents = spark.read.parquet(f"{out}/identifiers")
    assert SU.message_positions_of(read_messages(spark, f"{out}/topic"), idents, kept_only=False).isEmpty()
    stored = spark.read.parquet(f"{out}/stored_profiles")
    assert SU.stored_rows_of(stored, idents.filter(F.col("email").isNotNull())).isEmpty()
