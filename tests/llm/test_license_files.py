"""Documents that are a long licence text as published."""

from __future__ import annotations

from importlib.resources import files

from profilekit.llm.licenses import scan_licenses


def test_long_licences(spark):
    texts = [(f.name.removesuffix(".txt"), f.read_text()) for f in files("profilekit.llm").joinpath("license_files").iterdir()]
    found = scan_licenses(spark.createDataFrame(texts, "doc_id string, text string")).collect()
    assert len(texts) == 8 and all(r.whole_text_license == r.doc_id for r in found)
