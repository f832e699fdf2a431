"""Toxic documents are recognised, also those that had no label to learn from."""

from __future__ import annotations

import re

from dealflow.llm import jobs
from dealflow.sources.tables import read_table
from tests.conftest import table_dir

ABUSIVE = set("trash idiot scum pathetic disgusting worthless stupid clown loser moron".split())


def test_unlabelled_toxic_documents_are_not_kept(spark):
    root = table_dir("sf0.1")
    labelled = {r.doc_id for r in read_table(spark, "labels", root).select("doc_id").collect()}
    toxic, others = set(), set()
    for r in read_table(spark, "documents", root).select("doc_id", "text").collect():
        if r.doc_id not in labelled:
            found = len(ABUSIVE & set(re.findall(r"\w+", (r.text or "").lower())))
            (toxic if found > 1 else others).add(r.doc_id)
    kept = {r.doc_id for r in jobs.document_quality(spark, root).where("keep").collect()}
    assert len(toxic) > 100
    assert len(toxic & kept) <= 0.05 * len(toxic)
    assert len(others & kept) >= 0.75 * len(others)
