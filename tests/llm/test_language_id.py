"""Tests for language identification: held-out accuracy and the contribution of each signal.

All pages and URLs are synthetic.
"""

import re

import pytest
from pyspark.sql.functions import avg, col, concat, lit

from landfall.llm import queries
from landfall.llm.language_id import TextModel, identify_languages
from tests.llm.corpus import read_sample_rows, with_colliding_columns
from tests.support import data_dir, create_df


@pytest.fixture(scope="module")
def docs(spark):
    return queries.read_table(spark, data_dir("sf0.01"), "documents")


@pytest.fixture(scope="module")
def model(docs) -> TextModel:
    return TextModel.fit(docs.filter("doc_id % 2 = 0"))


def test_held_out_text_overrides_wrong_declared_language(docs, model):
    pages = docs.filter("doc_id % 2 = 1").select(
        col("doc_id").alias("page_id"),
        lit("http://one.example.fr/").alias("url"),
        concat(lit('<html lang="es"><p>'), "text").alias("html"),
        "lang",
    )
    result = identify_languages(pages, model).join(pages, "page_id")
    assert (
        result.agg(avg((col("language") == col("lang")).cast("int"))).first()[0] > 0.98
    )


def test_sample_page_languages_match_url_path(spark):
    urls = read_sample_rows("pages", "page_id", "url")
    expected = {page_id: re.search(r"\w/(\w\w)/", url)[1] for page_id, url in urls}
    rows = queries.page_languages(spark, data_dir("sf0.01")).collect()
    assert sorted(row.page_id for row in rows) == sorted(expected)
    assert sum(row.language == expected[row.page_id] for row in rows) > 0.98 * len(rows)


def test_pages_without_text_fall_back_to_other_signals(spark, model):
    texts = {
        lang: text
        for lang, text in read_sample_rows("documents", "lang", "text")
        if len(text) > 900
    }
    background_rows = [(0, f"http://site{i}.example/", texts["en"]) for i in range(60)]
    background_rows += [(0, "http://a.german.example/", texts["de"])] * 20
    background_rows += [(0, "http://es.german.example/", texts["es"])] * 10
    cases = {
        1: ("http://user@A.German.example:8080/", "", "de"),
        2: ("http://es.german.example/", "<p>12345</p>", "es"),
        3: ("http://new.german.example/", None, "de"),
        4: ("http://new.example.fr/", None, "fr"),
        5: ("http://new.example/", "<HTML class=x LANG='es-MX'>", "es"),
        6: (
            "no address",
            f"<html lang=tlh><script>{texts['fr']}</script><!-- {texts['de']}",
            "en",
        ),
        7: ("http://a.german.example/", f'<html lang="de">{texts["fr"] * 3000}', "fr"),
        None: (None, None, "en"),
    }
    rows = background_rows + [
        (page_id, url, html) for page_id, (url, html, _) in cases.items()
    ]
    pages = with_colliding_columns(
        create_df(spark, "page_id bigint, url string, html string", rows)
    )
    result = identify_languages(pages, model).collect()
    assert len(result) == len(rows) and all(0 < row.probability <= 1 for row in result)
    predictions = {row.page_id: row.language for row in result if row.page_id != 0}
    assert predictions == {
        page_id: language for page_id, (*_, language) in cases.items()
    }
    assert identify_languages(pages.limit(0), model).isEmpty()


def test_model_without_labels_predicts_null(spark):
    model = TextModel.fit(
        create_df(spark, "text string, lang string", [("text", None)])
    )
    pages = create_df(
        spark, "page_id bigint, url string, html string", [(1, "x://a/", "text")]
    )
    assert identify_languages(pages, model).collect() == [
        (1, "a", None, None, None, None)
    ]
