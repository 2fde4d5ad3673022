"""The corpus pipeline's stages on documents made up for these tests."""

import random

import corpus_pipeline as P

COLUMNS = "doc_id bigint, text string, lang string, source string"


def prose(rng, syllables, n):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n))


def test_rows_that_share_an_id_are_judged_alone(spark, scratch):
    rng, plain = random.Random(4), ["ka", "lo", "mi", "ter", "an", "su", "ple"]
    rows = [(i, prose(rng, plain, 40) + (" zorgwit" if i % 4 == 0 else ""), "aa", "web") for i in range(300)]  # an invented insult
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id bigint, toxic int").write.parquet(f"{scratch}/labels.parquet")
    clean = [prose(rng, plain, 40) for _ in range(6)]
    ids = [None, None, None, 7, 7, 8]
    docs = spark.createDataFrame(
        [(i, t, "aa", "web") for i, t in zip(ids, clean)] + [(None, clean[5], "aa", "web"), (None, "zorgwit zorgwit", "aa", "web"), (7, "ka zorgwit", "aa", "web")],
        COLUMNS)
    kept = P.drop_toxic(spark, docs, scratch)
    assert kept.columns == docs.columns
    assert sorted(r.text for r in kept.collect()) == sorted([*clean, clean[5]])
    once = P.drop_near_duplicates(spark, kept, scratch)
    assert sorted((r.text, r.doc_id or 0) for r in once.collect()) == sorted((t, i or 0) for i, t in zip(ids, clean))
    mixed = P.mix_sources(spark, once, scratch)
    assert {r.text for r in mixed.collect()} == set(clean) and 8 <= mixed.count() <= 10


def test_mixed_languages_stay_and_unknown_ones_go(spark, scratch):
    rng = random.Random(6)
    sounds = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "ver"], "cc": ["eau", "que", "éti"]}
    rows = [(i, prose(rng, sounds[k], 40), k, "web") for i in range(120) for k in [list(sounds)[i % 3]]]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{scratch}/documents.parquet")
    mixed = " ".join(prose(rng, sounds[k], n) for k, n in [("aa", 40), ("bb", 30), ("cc", 30)])
    texts = [mixed, prose(rng, sounds["bb"], 9), "xqzj wwkpq jjxz pqrr zzxyw", "12 34", None]
    docs = spark.createDataFrame([(None, t, None, "web") for t in texts], COLUMNS)
    assert {r.text for r in P.keep_known_languages(spark, docs, scratch).collect()} == set(texts[:2])


def test_a_whole_run_and_an_empty_one(spark, scratch):
    rng, plain = random.Random(8), ["ka", "lo", "mi", "ter", "an", "su", "ple"]
    rows = [(i, prose(rng, plain, 60) + (" zorgwit" if i % 4 == 0 else ""), "aa", "web", str(i)) for i in range(200)]  # an invented insult
    rows += [(i + 200, rows[i][1], "aa", "web", "copy") for i in range(1, 200, 4)]
    schema = COLUMNS + ", _row string"
    docs, labels = spark.createDataFrame(rows, schema), spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id bigint, toxic int")
    docs.write.parquet(f"{scratch}/some/documents.parquet")
    labels.write.parquet(f"{scratch}/some/labels.parquet")
    packed = P.run(spark, f"{scratch}/some")
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {i for i in range(200) if i % 4}
    kept = docs.where("doc_id < 8")
    for _, step in P.STAGES[:-1]:
        kept = step(spark, kept, f"{scratch}/some")
        assert kept.columns == docs.columns and all(r._row == str(r.doc_id) for r in kept.collect())
    docs.limit(0).write.parquet(f"{scratch}/none/documents.parquet")
    labels.limit(0).write.parquet(f"{scratch}/none/labels.parquet")
    assert P.run(spark, f"{scratch}/none").count() == 0
