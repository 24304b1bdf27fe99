"""Corpus-wide operators on small tables made up for the tests."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sitelens.llm import language_model, mixing, neighbours
from sitelens.llm.simhash import Forest


def _vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>")


def test_embedding_links_match_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(300, 16))
    crowd = centres[0] + rng.normal(scale=0.25, size=(80, 16))
    pairs = centres[1:40] + rng.normal(scale=0.1, size=(39, 16))
    points = np.vstack([centres, crowd, pairs, centres[5:8]]).astype(np.float32)
    odd = [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] + [1.0] * 15), (9003, [None] + [1.0] * 15)]
    found = neighbours.embedding_links(_vectors(spark, [(i, x.tolist()) for i, x in enumerate(points)] + odd), rows_per_chunk=30).toPandas().sort_values("id")
    unit = points.astype(float) / np.linalg.norm(points.astype(float), axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    forest = Forest(len(points))
    for i, j in zip(*np.nonzero(near)):
        forest.join(int(i), int(j))
    assert found.n_links.tolist() == [*(near.sum(1) - 1).tolist(), 0, 0, 0, 0]
    assert found.component.tolist() == [*(forest.root(i) for i in range(len(points))), 9000, 9001, 9002, 9003]


def test_rare_pairs_of_a_large_table_are_linked(spark):
    rng = np.random.default_rng(8)
    points = rng.normal(size=(16000, 48))
    points /= np.linalg.norm(points, axis=1)[:, None]
    aside = rng.normal(size=(40, 48))
    aside -= (aside * points[:40]).sum(1)[:, None] * points[:40]
    partners = 0.91 * points[:40] + np.sqrt(1 - 0.91**2) * aside / np.linalg.norm(aside, axis=1)[:, None]
    rows = [(i, x.tolist()) for i, x in enumerate(np.vstack([points, partners]).astype(np.float32))]
    found = neighbours.embedding_links(_vectors(spark, rows)).where("n_links > 0").toPandas().sort_values("id")
    assert found.id.tolist() == [*range(40), *range(16000, 16040)]
    assert found.component.tolist() == [*range(40)] * 2


def test_backoff_scores_follow_the_counts(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, "A b c"), (3, "x"), (4, None), (5, "b c")], "doc_id long, text string")
    rows = {r.id: r for r in language_model.backoff_scores(docs).collect()}
    # Elsewhere: a 1, b 2, c 2, ab 1, bc 2, abc 1, x 0; nine words in all.
    back = np.log(language_model.BACKOFF)
    first = np.log(1 / 9) + 2 * back
    assert rows[1].log_score == pytest.approx(first + np.log(1 / 1) + back + np.log(1 / 1))
    assert rows[5].log_score == pytest.approx(np.log(2 / 9) + 2 * back + np.log(2 / 2) + back)
    assert rows[3].log_score == pytest.approx(first) and rows[3].n_words == 1
    assert rows[4].n_words == 0 and rows[4].log_score == 0


def test_backoff_scores_equal_a_plain_count(spark):
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(30)]
    texts = [" ".join(rng.choice(words, rng.integers(0, 60))) for _ in range(300)]
    texts += [texts[0], None, "", "  ", "word " * 30_000, "Straße ß \U0001f600"]
    split = [(text or "").lower().split() for text in texts]
    counts = Counter(tuple(w[i - n + 1 : i + 1]) for w in split for n in (1, 2, 3) for i in range(n - 1, len(w)))
    total, back = sum(map(len, split)), np.log(language_model.BACKOFF)

    def score(words: list[str], i: int) -> float:
        for n in (3, 2):
            if i >= n - 1:
                gram = tuple(words[i - n + 1 : i + 1])
                seen, history = counts[gram] - 1, counts[gram[:-1]] - 1
                if seen > 0 and history > 0:
                    return np.log(seen / history) + (3 - n) * back
        return np.log(max(counts[words[i],] - 1, 1) / total) + 2 * back

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {r.id: r for r in language_model.backoff_scores(docs, block_bytes=20_000).collect()}
    assert len(found) == len(texts)
    for k, own in enumerate(split):
        assert found[k].n_words == len(own)
        assert found[k].log_score == pytest.approx(sum(score(own, i) for i in range(len(own))), rel=1e-9, abs=1e-9), k
    assert language_model.backoff_scores(docs.limit(0)).count() == 0


def test_rates_bring_domains_to_their_targets(spark):
    words = {"x": "red green blue pink", "y": "uno dos tres cuatro", "z": "eins zwei drei vier"}
    rows = [(i, " ".join([words[d]] * (3 + i % 5)), d) for i, d in enumerate("x" * 60 + "y" * 20 + "z" * 10)] + [(900, None, None), (901, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = mixing.fit_domains(docs, docs.select("doc_id", "lang"), "lang")
    found = mixing.mixing_rates(docs, model, {"x": 1, "y": 2, "z": 1}).toPandas()
    weight = found.mix_words.to_numpy() * found.mix_rate.to_numpy()
    reached = (np.array(found.mix_shares.tolist()) * weight[:, None]).sum(0) / found.mix_words.sum()
    assert len(found) == len(rows) and (found.mix_rate >= 0).all()
    assert reached == pytest.approx([0.25, 0.5, 0.25], abs=0.01)


def test_rare_domains_and_those_of_long_texts_get_their_share(spark):
    rows = [(i, "red green blue pink " * 5, "x") for i in range(3000)] + [(5000, "uno dos tres cuatro " * 5, "y"), (5001, "eins zwei drei vier " * 800, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = mixing.fit_domains(docs, docs.select("doc_id", "lang"), "lang", max_rows=30)
    assert model.domains == ["x", "y", "z"]
    found = mixing.mixing_rates(docs, model, dict.fromkeys("xyz", 1.0)).toPandas()
    weight = found.mix_words.to_numpy() * found.mix_rate.to_numpy()
    assert (np.array(found.mix_shares.tolist()) * weight[:, None]).sum(0) / found.mix_words.sum() == pytest.approx([1 / 3] * 3, abs=0.01)


def test_pipeline_keeps_clean_documents(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    result = corpus_pipeline.run(spark, root)
    kept = {r.doc_id for r in result.select("doc_id").collect()}
    assert set(docs.columns) <= set(result.columns)
    poor = {r.doc_id for r in labels.where("quality = 0").collect()}
    assert len(kept) > 0.75 * docs.count() and len(kept & poor) <= 0.2 * len(poor)
    assert result.where(F.col("text").isNull() & F.col("n_chars").isNotNull()).count() == 0


def test_stages_accept_an_empty_table(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    empty = spark.read.parquet(f"{root}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, root).count() == 0, name


def test_stages_leave_columns_of_any_name_alone(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    names = ["id", "kept", "kept_id", "n_bytes", "benchmark_hit", "mix_rate", "component"]
    docs = spark.read.parquet(f"{root}/documents.parquet").where("doc_id < 60")
    docs = docs.withColumns({name: F.concat(F.lit(name), F.col("doc_id").cast("string")) for name in names}).checkpoint()
    for title, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, root)
        last = title == corpus_pipeline.STAGES[-1][0]
        assert last or out.columns == docs.columns, title
        held = ["mix_rate_before" if last and name == "mix_rate" else name for name in names]
        rows = out.select("doc_id", *held).collect()
        assert rows and all(row[new] == f"{name}{row.doc_id}" for row in rows for name, new in zip(names, held)), title


def test_cutting_repeats_keeps_further_columns(spark):
    rows = [(1, "one text", 8, 2**62 + 1, ["a"], "en"), (2, "another", 7, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, crawl long, tags array<string>, lang string")
    cut = corpus_pipeline.cut_repeats(spark, docs, "")
    assert cut.columns == docs.columns and sorted(map(tuple, cut.collect())) == rows
