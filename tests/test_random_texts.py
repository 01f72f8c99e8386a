"""Fuzz-test the optimised text patterns against simple reference implementations."""

import re
import time
from random import Random

from pyspark.sql.functions import array

from lokerlens.collectors import fetches
from lokerlens.functions import cells, markup, text
from lokerlens.queries import collection
from tests import support
from tests.brute_force import common

WORD_PIECES = ["sql", "SQL", "node", "js", "ui", "ux", "7", *"./+#  ,_é²𝐒🚀\n"]
MARKUP_PIECES = [
    *"<<>>/p  \n\t\r\xa0x",
    "br",
    "DIV",
    "li",
    "<p>",
    "&lt;",
    "&amp;",
    "&#10;",
]
TERMS = ["sql", "node", "node.js", "ui/ux", "ui", ".js", "c++", "7"]


def generate_random_texts(pieces, count=3_000):
    rng = Random(len(pieces))
    return ["".join(rng.choices(pieces, k=rng.randrange(12))) for _ in range(count)]


def reference_tokens(value):
    return re.findall(r"\b[a-z0-9+#./]+\b", value.lower())


def test_token_and_term_extraction_matches_reference(spark):
    texts = generate_random_texts(WORD_PIECES)

    def extract_tokens_and_matches(value):
        matches = text.extract_matching_tokens(
            value, TERMS
        ), text.extract_matching_words(value, TERMS)
        return array(text.tokens(value), *matches)

    for value, (tokens, terms, words) in zip(
        texts,
        support.evaluate_column_function(spark, extract_tokens_and_matches, *texts),
    ):
        assert tokens == reference_tokens(value), value
        assert terms == common.deduplicate_by_key(
            token for token in tokens if token in TERMS
        ), value
        assert words == [
            word for word in re.findall(r"\w+", value.lower()) if word in TERMS
        ], value


def test_strip_whitespace_matches_python_strip(spark):
    texts = generate_random_texts([*text.WHITE_SPACE, *"aé!~\x7f\x01🚀" * 4])
    actual = support.evaluate_column_function(
        spark, lambda _: cells.strip_whitespace("value"), *texts
    )
    assert actual == [value.strip() for value in texts]


def test_html_to_text_matches_reference_on_malformed_markup(spark, tmp_path):
    pages = [
        {"page_id": i, "html": page}
        for i, page in enumerate(generate_random_texts(MARKUP_PIECES))
    ]
    data_dir = support.write_tables(tmp_path, pages=pages)
    support.assert_same_rows(
        collection.html_to_text(spark, data_dir), common.html_to_text(data_dir)
    )


def test_many_unclosed_tags_do_not_stall_parsing(spark):
    pages = [
        opening_tag * 100_000
        for opening_tag in ("<", "<p ", "<!--", "<script ", "<script>")
    ]

    def parse_page(page):
        columns = (
            markup.block_text(page),
            markup.strip_comments_and_scripts(page),
            fetches.extract_page_state(page),
        )
        return array(*columns)

    start = time.monotonic()
    actual = support.evaluate_column_function(spark, parse_page, *pages)

    assert time.monotonic() - start < 60
    assert [plain_text for plain_text, _, _ in actual] == [
        *(page.strip() for page in pages[:-1]),
        "",
    ]
    assert [state for _, _, state in actual] == [None] * len(pages)
