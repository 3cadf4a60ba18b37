"""Each stage of the corpus pipeline on documents made up for the test."""

import random

import pytest

import corpus_pipeline
from lotwise.llm import exact_dedup

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()


def made_up(draw, size):
    return " ".join(draw.choice(WORDS) + draw.choice(["", "s", "ed"]) for _ in range(size))


@pytest.fixture()
def corpus(spark, scratch):
    draw = random.Random(12)
    toxic = ["grubling snarfed", "vexolated grubling", "snarfed vexolated"]  # invented insults
    texts = {i: made_up(draw, 60) for i in range(300)}
    for i in range(0, 300, 3):
        words = texts[i].split()
        texts[i] = " ".join(words[:30] + draw.choice(toxic).split() + words[30:])
    leak = made_up(draw, 25)
    texts[601] = texts[1]
    texts[602] = texts[2].replace(" ", "  ")
    long = made_up(draw, 900)
    texts |= {610: long, 611: long + " omega", 612: made_up(draw, 20) + " " + leak + " " + made_up(draw, 20), 613: None, 614: ""}
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    rows += [(700, made_up(draw, 80), "en", "web", 1), (700, made_up(draw, 80), "en", "web", 1), (None, made_up(draw, 80), None, None, None)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, 1, int(i % 3 == 0)) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_every_stage_keeps_what_it_should(spark, corpus):
    docs = corpus_pipeline.table(spark, corpus, "documents")
    columns, ids = docs.columns, lambda df: sorted((r["doc_id"] for r in df.select("doc_id").collect()), key=str)
    before, after = ids(docs), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.written(stage(spark, docs, corpus), "stage")
        after[name] = ids(docs)
        if name != "tokens":
            assert docs.columns == columns
    toxic = set(range(0, 300, 3))
    assert len(toxic & set(after["toxicity"])) < 5
    assert sorted(set(before) - set(after["toxicity"]) - toxic, key=str) == []
    dropped = lambda earlier, later: sorted(set(earlier) - set(later), key=str)
    assert dropped(after["toxicity"], after["exact copies"]) == [601, 602, 614]
    # Both texts under one repeated id stay, and so does the one without an id.
    assert dropped(after["exact copies"], after["near copies"]) == [611]
    assert after["near copies"].count(700) == 2 and None in after["near copies"]
    assert dropped(after["near copies"], after["benchmark leaks"]) == [612]
    assert after["tokens"] == after["benchmark leaks"] and {"token_ids", "text"} <= set(docs.columns)


def test_exact_copies_keep_columns_with_clashing_names(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (2, "a", "y")], "doc_id long, text string, keep_id string")
    assert [tuple(r) for r in exact_dedup.label_copies(docs).where("kept").select("row.*").collect()] == [(1, "a", "x")]


def test_tokens_are_encoded_and_decoded_one_after_the_other(spark, corpus):
    tokens = corpus_pipeline.tokenise(spark, corpus_pipeline.table(spark, corpus, "documents"), corpus)
    plan = tokens._jdf.queryExecution().executedPlan().toString()
    # Each Python step in one plan has workers of its own in memory.
    assert plan.count("MapInArrow") == 1
    texts = {r["doc_id"]: r["text"] for r in tokens.where("doc_id in (610, 613, 614)").collect()}
    assert len(texts[610].split()) == 900 and texts[613] == texts[614] == ""
