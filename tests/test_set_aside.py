"""Rows that a job sets aside have tables of their own."""

from __future__ import annotations

from pyspark.sql import functions as F

from lexigraph.plans import answers, records


def test_rejected_manifest_lines(spark, sf, tmp_path):
    checked = records.manifest_validate(spark, sf, str(tmp_path / "rejected"))
    aside = spark.read.parquet(str(tmp_path / "rejected"))
    assert aside.columns == ["line_no", "source", "url", "reason"]
    expected = checked.where("status = 'rejected'").select("line_no", "reason")
    assert expected.count() > 0
    assert sorted(map(tuple, aside.select("line_no", "reason").collect())) == sorted(map(tuple, expected.collect()))


def test_unusable_fetches(spark, sf, tmp_path):
    replay = records.crawl_replay(spark, sf, str(tmp_path / "unusable"))
    aside = spark.read.parquet(str(tmp_path / "unusable"))
    assert {"status", "error"} <= set(aside.columns)
    assert sorted(r[0] for r in aside.select("line_no").collect()) == sorted(r[0] for r in replay.where("not usable").select("line_no").collect())


def test_answers_lines_and_triples(spark, sf, tmp_path):
    triples = answers.answers_to_triples(spark, sf, str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out" / "triples")).exceptAll(triples).isEmpty()
    unusable = spark.read.parquet(str(tmp_path / "out" / "unusable_answers"))
    current = answers.current_answers(spark, sf)
    assert unusable.count() == current.where(~F.contains("answer", F.lit("\n\n"))).count() > 0
    rejected = spark.read.parquet(str(tmp_path / "out" / "rejected_lines"))
    assert rejected.where("reason is null").isEmpty()
    assert rejected.join(triples, ["answer_id", "line_no"]).isEmpty()


def test_rejected_relation_lines(spark, sf, tmp_path):
    rejects = answers.triple_rejects(spark, sf, str(tmp_path / "rejects"))
    assert spark.read.parquet(str(tmp_path / "rejects")).count() == rejects.count() > 0
