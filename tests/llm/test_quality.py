import re
import string
from collections import Counter, defaultdict
from math import exp, log
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from feedmill.llm import kneser_ney
from feedmill.llm.kneser_ney import (
    BEGIN,
    ECHO,
    END,
    compute_perplexities,
    train_ngram_model,
)
from feedmill.llm.quality import (
    classify_quality,
    drop_low_quality,
    train_quality_model,
    filter_trusted_documents,
)
from feedmill.llm.words import tokenize
from feedmill.operators.frames import create_literal_df
from feedmill.session import get_checkpoint_dir
from feedmill.storage import Storage
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_FRAGMENTS,
    documents,
    generate_random_texts,
    generate_prose,
)
from tests.support import assert_rows

SYLLABLES = ["ka lo mi ren tus a ob il", "zu bé qua dor el in osh ty wa gor pe sa"]


class ReferenceWittenBell:
    """Witten-Bell over the bytes of words, written as its recursive formula."""

    def __init__(self, words):
        self.followers = defaultdict(Counter)
        for gram in (gram for word in words for gram in self.grams(word)):
            for start in range(3):
                self.followers[gram[start:2]][gram[2]] += 1

    def grams(self, word):
        padded = b"\xff\xff" + word.encode() + b"\xff"
        return [padded[start : start + 3] for start in range(len(padded) - 2)]

    def chance(self, context, byte):
        lower = self.chance(context[1:], byte) if context else 1 / 256
        seen = self.followers.get(context)
        return (
            (seen[byte] + len(seen) * lower) / (seen.total() + len(seen))
            if seen
            else lower
        )

    def log_chance(self, word):
        return sum(log(self.chance(gram[:2], gram[2])) for gram in self.grams(word))


class ReferenceKneserNey:
    """Interpolated modified Kneser-Ney, written as its recursive formula."""

    def __init__(self, texts, order):
        self.order, longest = order, order + (order > 1)
        counts = Counter(gram for text in texts for gram in self.grams(text))
        self.words = {gram[-1] for gram in counts}
        self.spelling = ReferenceWittenBell(self.words)
        for length in range(longest, 1, -1):
            counts.update([gram[1:] for gram in counts if len(gram) == length])
        self.followers = defaultdict(dict)
        self.discounts = {}
        for gram, count in counts.items():
            self.followers[gram[:-1]][gram[-1]] = count
        for length in range(longest):
            n = Counter(
                count for gram, count in counts.items() if len(gram) == length + 1
            )
            self.discounts[length] = [0, 0.5, 1, 1.5]
            if all(n[k] for k in (1, 2, 3, 4)):
                y = n[1] / (n[1] + 2 * n[2])
                found = [
                    1 - 2 * y * n[2] / n[1],
                    2 - 3 * y * n[3] / n[2],
                    3 - 4 * y * n[4] / n[3],
                ]
                self.discounts[length] = (
                    [0, *found] if min(found) > 0 else self.discounts[length]
                )

    def grams(self, text):
        found = tokenize(pa.array([text]))
        words = [BEGIN, *found.spellings.to_pylist(), END]
        tokens = list(words)
        shapes = ["edge", *found.shapes.tolist()]
        for at in range(3, len(words)):
            if words[at - 1 : at + 1] == words[at - 3 : at - 1]:
                tokens[at], shapes[at] = ECHO + words[at], "echo"
        if self.order == 1:
            return [(token,) for token in tokens[1:]]
        return [
            (*tokens[max(at - self.order + 1, 0) : at], shapes[at - 1], tokens[at])
            for at in range(1, len(tokens))
        ]

    def chance(self, context, token):
        lower = (
            self.chance(context[1:], token)
            if context
            else exp(self.spelling.log_chance(token))
        )
        seen = self.followers.get(context)
        discounts = self.discounts[len(context)]
        if not seen:
            return lower
        count = seen.get(token, 0)
        reserved = sum(discounts[min(n, 3)] for n in seen.values())
        return (count - discounts[min(count, 3)] + reserved * lower) / sum(
            seen.values()
        )

    def perplexity(self, text):
        return exp(
            -np.mean(
                [log(self.chance(gram[:-1], gram[-1])) for gram in self.grams(text)]
            )
        )


@pytest.mark.parametrize(("order", "hot_ngrams"), [(3, 200), (4, 0), (1, 10_000)])
def test_joins_give_the_perplexity_of_the_textbook_formula(spark, order, hot_ngrams):
    trusted = [
        *(generate_prose(Random(seed), 40) for seed in range(60)),
        *generate_random_texts(EDGE_CASE_FRAGMENTS, 20),
        "",
    ]
    model = train_ngram_model(documents(spark, enumerate(trusted)), order)
    textbook = ReferenceKneserNey(trusted, order)
    # Unseen words share what is left in proportion to their spellings, so one stands for all.
    unspelled = 1 - sum(
        exp(textbook.spelling.log_chance(word)) for word in textbook.words
    )
    all_unseen = unspelled / exp(textbook.spelling.log_chance("unseen"))
    for gram in textbook.grams(trusted[0])[:5]:
        known = sum(textbook.chance(gram[:-1], token) for token in textbook.words)
        assert known + all_unseen * textbook.chance(
            gram[:-1], "unseen"
        ) == pytest.approx(1)

    texts = [
        *trusted[:3],
        generate_prose(Random(99), 5000),
        *generate_random_texts(EDGE_CASE_FRAGMENTS, 20, seed=5),
        "",
        None,
    ]
    scores = compute_perplexities(
        documents(spark, enumerate(texts)), model, hot_ngrams=hot_ngrams
    )
    found = [row.perplexity for row in scores.orderBy("doc_id").collect()]
    assert found == pytest.approx(
        [textbook.perplexity(text or "") for text in texts], rel=1e-5
    )


@pytest.fixture(scope="module")
def trusted(spark):
    texts = (
        generate_prose(Random(seed), 150, SYLLABLES[seed % 2]) for seed in range(200)
    )
    return make_bilingual_df(spark, enumerate(texts))


@pytest.fixture(scope="module")
def model(trusted):
    return train_quality_model(trusted)


@pytest.fixture(scope="module")
def held_out(trusted):
    """Per language, the textbook perplexity of each trusted text under the other half."""
    rows = trusted.selectExpr(
        "text", "lang", "pmod(xxhash64(text), 2) AS half"
    ).collect()
    models = [
        ReferenceKneserNey([row.text for row in rows if row.half != n], 3)
        for n in (0, 1)
    ]
    scores = defaultdict(list)
    for row in rows:
        scores[row.lang].append(models[row.half].perplexity(row.text))
    return scores


def make_bilingual_df(spark, docs):
    """Odd ids are in the second language, whose name is missing."""
    return documents(spark, docs).withColumn(
        "lang", expr("if(doc_id % 2 = 0, 'xx', NULL)")
    )


def test_held_out_prose_stays_and_junk_goes_in_each_language(spark, model, held_out):
    # Ways to spoil a text, made up for the test.
    spoilers = [
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: " | ".join(text.split()),
        lambda text: " ".join(sorted(text.split())),
        lambda text: f"{max(text.split(), key=len)} " * 80,
        lambda text: text.replace(" ", " 17 "),
    ]
    texts = [
        generate_prose(Random(1000 + n), 10 + n, SYLLABLES[n % 2]) for n in range(240)
    ]
    docs = [
        (n, text if n < 200 else spoilers[n % 5](text)) for n, text in enumerate(texts)
    ]
    copies_of_junk = [(1000 + 2 * n, docs[200][1]) for n in range(300)]
    verdicts = classify_quality(
        make_bilingual_df(spark, docs + copies_of_junk), model
    ).collect()
    assert sorted(row.doc_id for row in verdicts if row.keep) == list(range(200))
    for lang in ("xx", None):
        own = [row for row in verdicts if row.lang == lang and row.doc_id < 1000]
        quantile = np.quantile(held_out[lang], 0.99, method="inverted_cdf")
        assert own[0].limit == pytest.approx(2 * quantile, rel=0.0011)
        assert Counter(row.tier for row in own)["head"] == pytest.approx(40, abs=3)


@pytest.mark.parametrize("n_junk", [31, 240])
def test_the_limit_does_not_move_with_the_share_of_junk(spark, model, n_junk):
    # Distinct spoiled texts, made up for the test: just over a third of the rows, then most.
    texts = [generate_prose(Random(2000 + n), 100) for n in range(60 + n_junk)]
    docs = [
        (2 * n, text if n < 60 else text.replace(" ", " | "))
        for n, text in enumerate(texts)
    ]
    clean = classify_quality(make_bilingual_df(spark, docs[:60]), model).first()
    verdicts = classify_quality(make_bilingual_df(spark, docs), model).collect()
    assert {row.limit for row in verdicts} == {clean.limit}
    assert sorted(row.doc_id for row in verdicts if row.keep) == list(range(0, 120, 2))


def test_a_language_without_trusted_text_takes_the_highest_limit(
    spark, model, held_out
):
    docs = documents(
        spark,
        [
            (0, generate_prose(Random(900), 100)),
            (1, generate_gibberish(Random(0), 100)),
        ],
    )
    verdicts = classify_quality(docs.withColumn("lang", lit("yy")), model).collect()
    highest = max(
        np.quantile(own, 0.99, method="inverted_cdf") for own in held_out.values()
    )
    assert verdicts[0].limit == pytest.approx(2 * highest, rel=0.0011)
    assert [row.doc_id for row in verdicts if row.keep] == [0]


def generate_gibberish(random, n_words):
    """Junk that is made up for the test."""
    lengths = random.choices(range(4, 13), k=n_words)
    return " ".join(
        "".join(random.choices(string.ascii_lowercase, k=k)) for k in lengths
    )


def test_random_letters_go_even_in_the_outline_of_prose(spark, model):
    # Spoiled texts, made up for the test.
    random = Random(3)
    good = [generate_prose(random, 100) for _ in range(60)]
    junk = [
        re.sub("[a-z]", lambda _: random.choice(string.ascii_lowercase), t)
        for t in good[:5]
    ]
    junk += [
        *(generate_gibberish(random, 100) for _ in range(5)),
        "qxzj" * 50_000,
        "kalo " * 80,
    ]
    docs = [(2 * n, text) for n, text in enumerate(good + junk)]
    assert_rows(
        drop_low_quality(make_bilingual_df(spark, docs), model).select("text"),
        zip(good),
    )


def test_every_trusted_word_is_known_however_rare(spark):
    words = [
        word for word in generate_gibberish(Random(4), 30_000).split() if len(word) == 8
    ]
    known = words[:3000]
    model = train_ngram_model(documents(spark, [(0, " ".join(known))]), order=1)
    scores = (
        compute_perplexities(documents(spark, enumerate(words)), model)
        .orderBy("doc_id")
        .collect()
    )
    found = [row.perplexity for row in scores]
    assert max(found[: len(known)]) < min(found[len(known) :])


def test_odd_rows_pass_unchanged_and_blank_ones_go(spark, model):
    good = [
        (n, generate_prose(Random(n), 80, SYLLABLES[n % 2])) for n in range(500, 520)
    ]
    good += [
        good[0],
        (500, good[2][1]),
        (None, good[1][1]),
        (600, generate_prose(Random(0), 40_000)),
    ]
    docs = make_bilingual_df(spark, [*good, (1, None), (2, ""), (3, " \n")])
    expected = [(*doc, *["given"] * len(CONFLICTING_COLUMNS)) for doc in good]
    assert_rows(drop_low_quality(docs, model).drop("lang"), expected)


def test_only_good_labels_that_are_not_toxic_are_trusted(spark):
    rows = [
        (0, 1, 0),
        (0, 1, 0),
        (1, 1, None),
        (2, 1, 1),
        (3, 0, 0),
        (4, None, 0),
        (None, 1, 0),
    ]
    labels = create_literal_df(spark, "doc_id long, quality int, toxic int", rows)
    docs = documents(spark, [*enumerate("abcdef"), (None, "g")])
    assert_rows(filter_trusted_documents(docs, labels).select("text"), [("a",), ("b",)])


def test_without_trusted_text_every_text_is_as_likely_as_any(spark):
    model = train_quality_model(make_bilingual_df(spark, []))
    verdicts = classify_quality(
        make_bilingual_df(spark, [(0, "a b"), (2, "?!")]), model
    )
    # Either text has three tokens, which are spelled with two bytes and three ends.
    uniform = pytest.approx(256 ** (5 / 3))
    assert [(row.perplexity, row.keep) for row in verdicts.collect()] == [
        (uniform, True)
    ] * 2
    assert classify_quality(make_bilingual_df(spark, []), model).isEmpty()


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_shards_waves_and_unnumbered_words_change_no_perplexity(
    spark, monkeypatch, order
):
    small = dict(SHARD_TOKENS=300, MIN_WAVE_BYTES=100, MAX_WAVES=2, NUMBERED_WORDS=20)
    for name, value in small.items():
        monkeypatch.setattr(kneser_ney, name, value)
    trusted = [
        *(generate_prose(Random(seed), 40) for seed in range(40)),
        *generate_random_texts(EDGE_CASE_FRAGMENTS, 20),
        "",
    ]
    trusted += [
        generate_prose(Random(seed), 40).replace(" ", " ka ") for seed in range(40, 60)
    ]
    texts = [
        *trusted[::5],
        generate_prose(Random(99), 500),
        *generate_random_texts(EDGE_CASE_FRAGMENTS, 20, seed=5),
        "",
    ]
    model = train_ngram_model(documents(spark, enumerate(trusted)), order)
    docs = documents(spark, enumerate(texts)).withColumn(
        "doc_id", expr("'d' || doc_id")
    )
    found = dict(
        compute_perplexities(docs, model, hot_ngrams=10)
        .select("doc_id", "perplexity")
        .collect()
    )
    textbook = ReferenceKneserNey(trusted, order)
    expected = {f"d{n}": textbook.perplexity(text) for n, text in enumerate(texts)}
    assert found == pytest.approx(expected, rel=1e-5)


def test_training_leaves_few_bytes_per_word_on_disk(spark):
    random = Random(5)
    folder = get_checkpoint_dir(spark)
    words = generate_gibberish(random, 2000).split()
    texts = [" ".join(random.choices(words, k=500)) for _ in range(200)]
    before = Storage(spark, folder).size(folder)
    train_quality_model(make_bilingual_df(spark, enumerate(texts)))
    assert Storage(spark, folder).size(folder) - before < 12 * 200 * 500


def test_words_are_counted_once_and_each_model_is_read_once(
    spark, trusted, monkeypatch
):
    to_parcels = kneser_ney.to_parcels
    map_batches = kneser_ney.map_batches
    passes = Counter()

    def counted(run):
        def counting(rows, work, *schema):
            passes[getattr(work, "func", work).__name__] += 1
            return run(rows, work, *schema)

        return counting

    monkeypatch.setattr(kneser_ney, "to_parcels", counted(to_parcels))
    monkeypatch.setattr(kneser_ney, "map_batches", counted(map_batches))
    monkeypatch.setattr(kneser_ney, "MIN_WAVE_BYTES", 100)
    docs = make_bilingual_df(
        spark, [(0, " " * 100 + generate_prose(Random(0), 150)), (2, " " * 100)]
    )
    verdicts = classify_quality(docs, train_quality_model(trusted))
    assert_rows(verdicts.select("doc_id", "keep"), [(0, True), (2, False)])
    assert (passes["_word_uses"], passes["_ask"]) == (1, 3)


def test_only_a_part_of_the_smoothed_pairs_is_shuffled_at_a_time(trusted, monkeypatch):
    per_shard, shuffled = kneser_ney.per_shard, []

    def measuring(parcels, work):
        if work is kneser_ney._merge_bigram_blocks:
            shuffled.append(parcels.agg(F.sum("n_rows")).first()[0])
        return per_shard(parcels, work)

    monkeypatch.setattr(kneser_ney, "per_shard", measuring)
    monkeypatch.setattr(kneser_ney, "MIN_WAVE_BYTES", 100)
    monkeypatch.setattr(kneser_ney, "SHARD_TOKENS", 4000)
    train_ngram_model(trusted)
    assert max(shuffled) < 0.7 * sum(shuffled)


def test_only_the_broadcast_of_the_final_model_outlives_scoring(
    spark, trusted, monkeypatch
):
    broadcast, made = spark.sparkContext.broadcast, []

    def recording(value):
        made.append(broadcast(value))
        return made[-1]

    monkeypatch.setattr(spark.sparkContext, "broadcast", recording)
    model = train_quality_model(trusted)
    verdicts = classify_quality(trusted, model)
    assert sum(shared._jbroadcast.isValid() for shared in made) == 1
    model.ngrams.discard()
    assert not any(shared._jbroadcast.isValid() for shared in made)
    assert verdicts.filter("keep").count() == 200
