"""The whole corpus pipeline over a small made-up corpus with odd rows."""

import hashlib
import random

import corpus_pipeline

INSULT = "grobble"  # made up for the test


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(11)
    words = [a + b for a in ("ka", "lo", "mi", "tu", "se", "ra") for b in ("ran", "dil", "vos", "pem", "nit", "gar")]
    rows = []
    for k in range(240):
        text = ". ".join(" ".join(rng.choices(words, k=9)) for _ in range(12)) + "."
        rows.append((k, text + (f" You {INSULT}!" if k % 6 == 0 else ""), "en", rng.choice(["a", "b", None])))
    rows += [(1000 + k, rows[1][1].upper(), "en", "a") for k in range(30)]  # copies in capitals
    rows += [(2000, "write to jo.doe@mail1.example.com " + rows[7][1][::-1], None, "b"), (2001, None, None, None), (2002, "", "en", "a"), (None, "no id at all", "en", "b")]
    docs = spark.createDataFrame([(*r, len(r[1] or ""), "kept") for r in rows], "doc_id bigint, text string, lang string, source string, n_chars bigint, score string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, int(k % 6 == 0)) for k in range(240)], "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    results, current = {}, spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, current, str(tmp_path))
        if name != "token_ids":
            assert result.columns == docs.columns
        result.write.parquet(f"{tmp_path}/{name}")
        current = spark.read.parquet(f"{tmp_path}/{name}")
        results[name] = current.collect()

    clean = {r["doc_id"] for r in results["toxicity"]}
    assert clean == {r[0] for r in rows if INSULT not in (r[1] or "")} and {r["score"] for r in results["toxicity"]} == {"kept"}
    single = {r["doc_id"] for r in results["near_duplicates"]}
    assert single == {k for k in clean if k is None or k < 1000 or k in (2000, 2001)}
    masked = {r["doc_id"]: r["text"] for r in results["personal_data"]}
    assert set(masked) == single and "jo.doe" not in masked[2000] and masked[1] == rows[1][1] and masked[2001] is None
    mixed = results["source_mix"]
    assert {r["doc_id"] for r in mixed} <= single - {2001} and len(mixed) > len(single) and all(r["n_chars"] == len(r["text"]) for r in mixed)
    assert sorted(r["decoded_sha256"] for r in results["token_ids"]) == sorted(hashlib.sha256(r["text"].encode()).hexdigest() for r in mixed)
