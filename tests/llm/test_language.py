import pytest
from pyspark.sql.functions import avg, col, lit, xxhash64

from claimforge.llm.language import identify_languages, extract_page_signals
from claimforge.llm.language_model import fit_language_model
from claimforge.llm.queries import fused_languages
from claimforge.llm.tables import TEXT_TABLES, read_text_table
from claimforge.session import create_small_df
from tests.llm.corpus import collect_by_id, records, with_conflicting_columns
from tests.support import collect_tuples

ENGLISH = "the weather was thoroughly awful throughout the week hotel"
GERMAN = "die straße führt über eine schöne brücke zum schloß hotel"
LANGUAGE_INPUT_SCHEMA = "id long, text string, host string, declared string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [(ENGLISH, "en"), (GERMAN, "de"), (None, "de"), ("unlabelled", None)]
    return fit_language_model(create_small_df(spark, rows, "text string, lang string"))


def identify(spark, model, rows) -> dict:
    signals_df = with_conflicting_columns(
        create_small_df(spark, rows, LANGUAGE_INPUT_SCHEMA)
    )
    return collect_by_id(identify_languages(signals_df, model, ["id"]), "id")


def test_accuracy_on_held_out_documents(spark, sample_dir):
    docs_df = read_text_table(spark, sample_dir, "documents")
    is_held_out = xxhash64("doc_id") % 2 == 0
    model = fit_language_model(docs_df.where(~is_held_out))
    signals_df = docs_df.where(is_held_out).withColumnsRenamed(
        {"lang": "truth", "source": "host"}
    )
    predictions_df = identify_languages(
        signals_df.withColumn("declared", lit("")), model, ["truth"]
    )
    assert (
        predictions_df.agg(avg((col("lang") == col("truth")).cast("int"))).first()[0]
        >= 0.95
    )


def test_every_page_and_document_gets_a_language(spark, tiny_dir):
    predictions = records(fused_languages(spark, tiny_dir))
    pages = [row for row in predictions if row["page_id"] is not None]
    assert len(pages) == read_text_table(spark, tiny_dir, "pages").count()
    assert (
        len(predictions) - len(pages)
        == read_text_table(spark, tiny_dir, "documents").count()
    )
    assert sum(row["text_lang"] == row["declared_lang"] for row in pages) >= 0.9 * len(
        pages
    )


@pytest.mark.usefixtures("as_if_huge")
def test_metadata_determines_language_only_for_ambiguous_text(spark, model):
    background_rows = [
        (GERMAN, "a.north.example", "de"),
        (ENGLISH, "a.south.example", "en"),
    ] * 20
    expected = {
        ("hotel", "a.north.example", None): "de",
        ("hotel", "a.south.example", None): "en",
        (None, "new.north.example", None): "de",
        ("", "new.south.example", None): "en",
        ("123", "example.de", None): "de",
        ("123", "example.co.uk", None): "en",
        ("hotel", None, "de"): "de",
        ("hotel", None, "en"): "en",
        (f"{ENGLISH} " * 20_000, "a.north.example", "de"): "en",
        (None, None, "xx"): "und",
    }
    predictions = identify(
        spark,
        model,
        [(i, *signals) for i, signals in enumerate([*expected, *background_rows])],
    )
    assert [predictions[i]["lang"] for i in range(len(expected))] == list(
        expected.values()
    )


def test_host_prior_is_smoothed_and_excludes_current_row(spark, model):
    rows = [(i, f"{GERMAN} " * 9, "only.example", None) for i in range(3)]
    predictions = identify(spark, model, [*rows, (9, None, "only.example", None)])
    corpus_prior = (3 + 1) / (3 + 2)
    assert predictions[9]["confidence"] == pytest.approx(
        (3 + 5 * corpus_prior) / (3 + 5)
    )


def test_ties_resolve_to_first_language_and_duplicates_are_preserved(spark, model):
    signals_df = create_small_df(
        spark, [(None, None, "silent.example", None)] * 2, LANGUAGE_INPUT_SCHEMA
    )
    predictions_df = identify_languages(signals_df, model, ["id"]).select(
        "id", "lang", "confidence"
    )
    assert collect_tuples(predictions_df) == [(None, "de", 0.5)] * 2


def test_extracts_signals_from_html_and_url(spark):
    html = (
        "<HTML class=x xml:lang='DE-at'><script>a='</p>'</script><nav>menu</nav><!-- note -->"
        "<p>eins&nbsp;zwei < drei<footer>unclosed"
    )
    rows = [
        (1, "HTTPS://me@Www.Example.DE.:8080/a?b", html),
        (2, None, None),
        (3, "", "<p>x"),
    ]
    signals = collect_by_id(
        extract_page_signals(create_small_df(spark, rows, TEXT_TABLES["pages"])),
        "page_id",
    )
    assert signals[1]["text"].split() == ["eins", "zwei", "<", "drei"]
    assert (signals[1]["host"], signals[1]["declared"]) == ("www.example.de", "de")
    assert {
        signals[page_id][name] for page_id in (2, 3) for name in ("host", "declared")
    } == {None}


def test_handles_untrained_model_and_empty_input(spark):
    untrained = fit_language_model(
        create_small_df(spark, [], "text string, lang string")
    )
    assert (
        identify(spark, untrained, [(1, ENGLISH, "example.de", "en")])[1]["lang"]
        == "und"
    )
    assert identify(spark, untrained, []) == {}
