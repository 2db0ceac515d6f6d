"""The whole corpus pipeline over documents of which each stage has some to drop or change."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from conftest import scale_dir
from tillroll.llm import merge_dropout


def test_every_stage_takes_effect(spark, tmp_path):
    source = scale_dir("sf0.001")
    english = spark.read.parquet(f"{source}/documents.parquet").where("lang = 'en'")
    words = sorted({w for r in english.select("text").collect() for w in (r.text or "").split() if w.isalpha()})
    item = max((r.text for r in spark.read.parquet(f"{source}/benchmark.parquet").collect()), key=len)
    rng = random.Random(3)

    # Made up for the test: prose of known words in a random order.
    def prose(n):
        return " ".join(rng.choices(words, k=n))

    passage, base = prose(60), prose(300)
    made = {
        "short": prose(20),
        "repetitive": "buy now cheap " * 200,
        "first": base,
        "copy": base,
        "near copy": base.replace(base.split()[150], "changed", 1),
        "has passage": f"{prose(200)} {passage} {prose(50)}",
        "repeats passage": f"{prose(120)} {passage} {prose(120)}",
        "benchmark": f"{prose(100)} {item} {prose(100)}",
        "missing": None,
        "empty": "",
        **{f"clean {i}": prose(200 + i) for i in range(30)},
    }
    rows = [(i, t, "en", "test", len(t or "")) for i, t in enumerate(made.values())]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{source}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")

    encoded = corpus_pipeline.run(spark, str(tmp_path))
    text = merge_dropout.decode_ids(F.col("piece_ids"), merge_dropout.model_path())
    names = list(made)
    kept = {names[r.doc_id]: r.text for r in encoded.select("doc_id", text.alias("text")).collect()}
    dropped = {"short", "repetitive", "copy", "near copy", "benchmark", "missing", "empty"}
    assert set(kept) == set(made) - dropped
    changed = {name for name, found in kept.items() if found != made[name]}
    assert changed == {"repeats passage"}
    assert kept["repeats passage"] == made["repeats passage"].replace(f"{passage} ", "")
