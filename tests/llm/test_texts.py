import sys

from fleetgauge.llm.texts import count_words, sanitize_text, extract_words
from tests.llm.corpus import documents, collect_sorted, plain_words

SURROGATES = range(0xD800, 0xE000)


def test_words_split_only_on_non_alphanumeric_ascii(spark):
    characters = [
        chr(code) for code in range(sys.maxunicode + 1) if code not in SURROGATES
    ]
    texts = [
        "x".join(characters[i : i + 50_000]) for i in range(0, len(characters), 50_000)
    ]
    texts += ["X".join(characters[:128]), ""]
    text_col = sanitize_text("text")
    words_df = documents(spark, texts).select(
        "doc_id", extract_words(text_col), count_words(text_col)
    )
    expected = [(words, len(words)) for words in map(plain_words, texts)]
    assert [row[1:] for row in collect_sorted(words_df)] == expected
