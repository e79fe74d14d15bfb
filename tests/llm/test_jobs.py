"""Digests of the ready-to-run jobs, recomputed from the texts."""

import hashlib
import re

from pitchstar.llm import jobs


def test_secret_digests(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = jobs.secret_spans(spark, folder).collect()
    assert sum(r["n_assign"] + r["n_access"] + r["n_hex"] for r in rows) > 0
    for row in rows:
        spans = [x for x in row["spans"].split(",") if x.split(":")[0] in ("assign", "access", "hex")]
        assert row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row["n_access"] == sum(len(x) >= 20 for x in re.findall("AKIA[A-Z0-9]+", texts[row["doc_id"]]))


def test_other_digests_hold_every_document(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    ids = sorted(r["doc_id"] for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").collect())
    for job in (jobs.token_id_files, jobs.document_quality, jobs.repeated_passages, jobs.document_languages, jobs.near_duplicates_of_documents):
        assert sorted(r["doc_id"] for r in job(spark, folder).collect()) == ids, job.__name__
    assert {r["doc_id"] for r in jobs.packed_sequences(spark, folder).collect()} == set(ids)
    kept = jobs.deduplicated_lines(spark, folder).collect()
    leaks = jobs.benchmark_leaks(spark, folder).collect()
    assert {r["doc_id"] for r in [*kept, *leaks]} <= set(ids)
    assert jobs.url_verdicts(spark, folder).collect()
