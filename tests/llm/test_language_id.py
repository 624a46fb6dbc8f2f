import math
import random
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetgauge.llm import queries
from fleetgauge.llm.language_id import (
    BLOCK_BYTES,
    LanguageModel,
    drop_unidentified,
    fit_language_model,
    identify_languages,
    normalize,
)
from tests.llm.corpus import documents, collect_sorted, random_text

pytestmark = pytest.mark.usefixtures("side_by_side")

# Syllables for synthetic languages; the first two share an alphabet.
SYLLABLES = {"aa": "ta re mi ko", "bb": "at er im ok", "cc": "да не то ли"}
# A sample with more distinct symbols than fit in one word of a state's bitmask.
HIGH_ENTROPY_BYTES = bytes(random.Random(1).choices(range(1, 200), k=3000))


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "text string, lang string")


def reference_phrases(text, sample):
    n_phrases = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in sample:
            end += 1
        n_phrases, start = n_phrases + 1, end
    return n_phrases


@settings(max_examples=150, deadline=None)
@given(
    sample=st.text("ab ", max_size=60),
    text=st.text("abc ", min_size=1),
    n=st.integers(1, 99),
)
def test_automaton_finds_longest_matches(sample, text, n):
    sample, texts = sample.encode(), [text.encode(), text.encode() * n]
    bits = LanguageModel({"x": sample}).code_lengths(texts)[:, 0]
    expected = [
        reference_phrases(t, sample) * math.log2(len(sample) + 256) for t in texts
    ]
    assert bits == pytest.approx(expected)


@pytest.mark.parametrize(
    "sample",
    [b"aaaaaaa", b"a" * 1500, normalize(random_text(1, 900)), HIGH_ENTROPY_BYTES],
    ids=len,
)
def test_phrases_span_blocks_but_not_texts(sample):
    runs = [b"a" * n for n in (BLOCK_BYTES, BLOCK_BYTES + 1, 1, 9 * BLOCK_BYTES - 1)]
    texts = [*runs, sample, sample[3:] * 3, normalize(random_text(2, 2000))]
    bits = LanguageModel({"x": sample}).code_lengths(texts)[:, 0]
    phrase_counts = bits / math.log2(len(sample) + 256)
    assert phrase_counts == pytest.approx(
        [reference_phrases(text, sample) for text in texts]
    )


def test_handles_imbalanced_samples_and_scores_full_text(spark):
    sizes = {"aa": 400, "bb": 6, "cc": 20}
    rows = [
        (random_text(n, 60, SYLLABLES[lang]), lang)
        for lang in sizes
        for n in range(sizes[lang])
    ]
    rows += [("a", "tiny"), (None, "void"), ("123", "void"), ("unlabelled", None)]
    model = fit_language_model(make_labelled_df(spark, rows), rows_per_language=50)
    assert list(model.samples) == ["aa", "bb", "cc", "tiny"]
    sampled_texts = [
        text
        for text, lang in rows
        if lang == "aa" and normalize(text) in model.samples["aa"]
    ]
    assert (len(sampled_texts), len(model.held_back["aa"])) == (40, 10)
    assert len(model.samples["aa"]) == len(normalize(" ".join(sampled_texts)))
    refit_model = fit_language_model(
        make_labelled_df(spark, rows[::-1] * 2), rows_per_language=50
    )
    assert refit_model.samples == model.samples

    texts = [random_text(-1, 12, syllables).upper() for syllables in SYLLABLES.values()]
    texts.append(
        f"{random_text(-2, 20_000, SYLLABLES['aa'])} {random_text(-3, 80_000, SYLLABLES['bb'])}"
    )
    rows = collect_sorted(identify_languages(documents(spark, texts), model))
    assert [row.lang_pred for row in rows] == ["aa", "bb", "cc", "bb"]
    *monolingual_rows, mixed_row = rows
    assert (
        all(0.9 < row.score <= 1 for row in monolingual_rows)
        and 0.7 < mixed_row.score < 0.9
    )


def test_ties_and_texts_without_letters(spark):
    model = LanguageModel({"yy": normalize("same"), "xx": normalize("same")})
    rows = collect_sorted(
        identify_languages(documents(spark, ["same", None, "", "12 ½ 🙂!"]), model)
    )
    assert [(row.lang_pred, row.score) for row in rows] == [
        ("xx", 0.5),
        *[("und", 0.0)] * 3,
    ]


def test_drops_unidentified_texts_but_keeps_short_and_mixed_texts(spark):
    model = LanguageModel(
        {k: normalize(random_text(1, 3000, SYLLABLES[k])) for k in ("aa", "bb")}
    )
    identifiable = [
        "Ta.",
        "A",
        random_text(2, 50, SYLLABLES["aa"]) + random_text(2, 50, SYLLABLES["bb"]),
    ]
    unidentifiable = [
        random_text(3, 50, SYLLABLES["cc"]),
        random_text(3, 50, "x q z v w j"),
        "12 !",
        "",
        None,
    ]
    filtered_df = drop_unidentified(
        documents(spark, identifiable + unidentifiable), model
    )
    assert collect_sorted(filtered_df.drop("lang")) == list(enumerate(identifiable))


def test_no_labels_predicts_und_and_too_many_labels_raises(spark):
    model = fit_language_model(make_labelled_df(spark, [("words", None)]))
    assert identify_languages(documents(spark, ["words"]), model).first()[2:] == (
        "und",
        0,
        None,
        0,
    )
    with pytest.raises(ValueError, match="more than 1"):
        fit_language_model(
            make_labelled_df(spark, [("a", "aa"), ("b", "bb")]), max_rows=1
        )


def test_query_is_accurate_on_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    docs = queries.read_input(spark, medium_dir, "documents")
    rows = collect_sorted(queries.document_languages(spark, medium_dir))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    is_correct = [
        r.lang_pred == d.lang
        for r, d in zip(rows, collect_sorted(docs), strict=True)
        if r.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)

    masked_lang = F.when(queries.held_out(4), "hidden").otherwise(F.col("lang"))
    docs.withColumn("lang", masked_lang).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted(queries.document_languages(spark, str(tmp_path))) == rows


def test_query_matches_reference_greedy_parse(spark, small_dir):
    docs = queries.read_input(spark, small_dir, "documents")
    samples = fit_language_model(docs.filter(~queries.held_out(4))).samples
    rows = collect_sorted(queries.document_languages(spark, small_dir))
    for doc, row in zip(collect_sorted(docs), rows, strict=True):
        if row.held_out:
            text, costs = normalize(doc.text), []
            for lang, sample in samples.items():
                n_phrases = reference_phrases(text, sample)
                bits = math.log2(len(sample) + 256)
                costs.append(
                    (n_phrases * bits, lang, (n_phrases - 1) * bits / len(text))
                )
            assert (row.lang_pred, pytest.approx(row.bits_per_byte)) == min(costs)[1:]


def test_drops_unknown_latin_script_text_and_labels_clean_documents(spark, medium_dir):
    docs = queries.read_input(spark, medium_dir, "documents")
    model = fit_language_model(docs.filter(~queries.held_out(4)))
    held_out_df = docs.filter(queries.held_out(4))
    # Synthetic Finnish and Indonesian sentences, C code and random hexadecimal digits.
    unknown_texts = [
        "Huomenna sataa lunta koko maassa, ja junat kulkevat myöhässä iltapäivään asti. "
        * 3,
        "Besok pagi kami akan pergi ke pasar untuk membeli sayur dan buah yang segar. "
        * 3,
        "for (int i = 0; i < count; i++) { total += values[i] * weight; } return total;\n"
        * 3,
        random.Random(1).randbytes(400).hex(),
    ]
    unknown_df = documents(spark, unknown_texts)
    assert (
        max(row.score for row in identify_languages(unknown_df, model).collect()) < 0.5
    )
    actual = collect_sorted(
        drop_unidentified(held_out_df.select("doc_id", "text").union(unknown_df), model)
    )
    assert [row[:2] for row in actual] == [
        row[:2] for row in collect_sorted(held_out_df)
    ]
    assert sum(
        a.lang == b.lang for a, b in zip(actual, collect_sorted(held_out_df))
    ) >= 0.98 * len(actual)


def test_300_languages_stay_within_row_and_memory_budgets(spark):
    def make_text(language: int, seed: int) -> str:
        rng = random.Random(language)
        syllables = ("".join(rng.choices("aeioulmnrst", k=3)) for _ in range(4))
        return random_text(seed, 40, " ".join(syllables))

    rows = [(make_text(n, seed), f"l{n:03}") for n in range(300) for seed in range(12)]
    model = fit_language_model(make_labelled_df(spark, rows))
    bits = model.code_lengths([normalize(make_text(n, -1)) for n in range(300)])
    assert bits.argmin(axis=1).tolist() == list(range(300))
    parser_bytes = sum(
        p.masks.nbytes + p.stops.nbytes + p.targets.nbytes for p in model._parsers
    )
    assert parser_bytes < 40 * sum(map(len, model.samples.values())) < 40 * 2400 * 400
