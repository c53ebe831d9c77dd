"""Tests for language identification: held-out accuracy and the effect of each signal."""

import random

import numpy as np
import pyarrow as pa
import pytest

from shelfwatch.llm.language import (
    FusionConfig,
    identify_document_languages,
    identify_page_languages,
)
from shelfwatch.llm.language_model import LanguageModel
from shelfwatch.llm.queries import corpus_languages
from shelfwatch.llm.tables import read_corpus
from tests.llm.samples import create_df_with_conflicting_columns
from tests.support import collect_dicts, read_input_records, collect_sorted_tuples

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
PAGES_SCHEMA = "page_id bigint, url string, html string"
# Two synthetic languages with the same structure, so their one shared word is equally likely in both.
GERMAN = "baba daba " * 30
FRENCH = "kiki liki " * 30
SHARED = "zozo"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (1, GERMAN + f"{SHARED} " * 30, "de", None),
        (2, FRENCH + f"{SHARED} " * 30, "fr", None),
    ]
    return LanguageModel.fit(
        create_df_with_conflicting_columns(
            spark,
            DOCUMENTS_SCHEMA,
            [*rows, (3, "unlabelled", None, None), (4, None, "de", None)],
        )
    )


def test_markup_tld_and_host_priors_resolve_ambiguous_text(spark, model):
    cases = [
        ("http://one.example/", f'<html class=x LANG="fr-CA"><p>{SHARED}', "fr"),
        (
            "http://two.example/",
            f'<meta content="de" http-equiv="Content-Language"><p>{SHARED}',
            "de",
        ),
        ("https://three.example.fr:8080/", SHARED, "fr"),
        ("http://four.example.de", SHARED, "de"),
        ("http://de.mixed.example/", SHARED, "de"),
        ("http://fr.mixed.example/", SHARED, "fr"),
        ("http://new.french.example/", SHARED, "fr"),
        ("http://fr.mixed.example/", f"<html lang=fr><p>{GERMAN}", "de"),
        (None, GERMAN, "de"),
        ("nonsense", None, "und"),
    ]
    text_by_host = {
        "de.mixed": GERMAN,
        "fr.mixed": FRENCH,
        "www.french": FRENCH,
        "www.german": GERMAN,
    }
    peer_pages = [
        (f"http://{host}.example/{i}", text)
        for host, text in text_by_host.items()
        for i in range(40)
    ]
    pages = [
        (page_id, url, html)
        for page_id, (url, html, *_) in enumerate([*cases, *peer_pages])
    ]
    actual = collect_sorted_tuples(
        identify_page_languages(
            create_df_with_conflicting_columns(spark, PAGES_SCHEMA, pages), model
        ),
        "page_id",
        "language",
        "kept",
    )
    assert [row[1:] for row in actual[: len(cases)]] == [
        (language, language != "und") for *_, language in cases
    ]


def test_posteriors_match_reference(spark, model):
    rng = random.Random(1)
    classes = ["de", "fr", "und"]
    hosts = [
        (rng.choice("ab"), rng.choice(["x.de", "y.fr", "z.com", "z.com"]))
        for _ in range(60)
    ]
    declared_langs = [rng.choice(["de", "fr", "ja", ""]) for _ in hosts]
    texts = [
        rng.choice([SHARED, SHARED, "baba", "kiki zozo", "zo", GERMAN]) for _ in hosts
    ]

    def compute_likelihoods(hint: str, accuracy: float) -> list[float]:
        return [
            accuracy if language == hint else (1 - accuracy) / 2 for language in classes
        ]

    page_probs = np.exp(
        np.pad(
            model.log_likelihoods(pa.array(texts))[0].astype(np.longdouble),
            ((0, 0), (0, 1)),
        )
    )
    page_probs *= [compute_likelihoods(hint, 0.85) for hint in declared_langs]
    page_probs *= [
        compute_likelihoods(domain.partition(".")[2], 0.7) for _, domain in hosts
    ]
    page_probs /= page_probs.sum(axis=1, keepdims=True)
    expected = []
    for page_id, host in enumerate(hosts):
        prior = np.full(3, 1 / 3)
        for level in (2, 1, 0):
            peers = [
                peer_id
                for peer_id, peer_host in enumerate(hosts)
                if peer_id != page_id and peer_host[level:] == host[level:]
            ]
            prior = (page_probs[peers].sum(axis=0) + 10 * prior) / (len(peers) + 10)
        posterior = page_probs[page_id] * prior / (page_probs[page_id] @ prior)
        expected.append(
            (
                page_id,
                classes[posterior.argmax()],
                pytest.approx(float(posterior.max()), abs=1e-5),
            )
        )

    pages = [
        (
            page_id,
            "http://%s.%s/" % hosts[page_id],
            f"<html lang='{declared_langs[page_id]}'><p>{texts[page_id]}",
        )
        for page_id in range(60)
    ]
    assert (
        collect_sorted_tuples(
            identify_page_languages(
                create_df_with_conflicting_columns(spark, PAGES_SCHEMA, pages), model
            ).drop("kept")
        )
        == expected
    )


def test_edge_case_rows(spark, model):
    texts = [
        None,
        "",
        "123 ?!",
        "совсем другой язык здесь",
        GERMAN * 20_000,
        FRENCH.upper(),
        FRENCH,
        SHARED,
    ]
    rows = [(doc_id, text, "de", None) for doc_id, text in enumerate(texts)]
    rows += [rows[6], (None, GERMAN, None, "a"), (None, GERMAN, None, "a")]
    documents_df = create_df_with_conflicting_columns(spark, DOCUMENTS_SCHEMA, rows)
    actual = collect_sorted_tuples(
        identify_document_languages(documents_df, model), "doc_id", "language", "kept"
    )
    assert actual[:4] == [(doc_id, "und", False) for doc_id in range(4)]
    assert actual[4:8] == [
        (4, "de", True),
        (5, "fr", True),
        (6, "fr", True),
        (6, "fr", True),
    ]
    assert not actual[8][2] and actual[9:] == [(None, "de", True)] * 2
    french_df = identify_document_languages(
        documents_df, model, FusionConfig(languages=["fr"])
    ).filter("kept")
    assert collect_sorted_tuples(french_df, "doc_id") == [(5,), (6,), (6,)]


def test_empty_table_and_empty_model(spark, model):
    empty_df = create_df_with_conflicting_columns(spark, DOCUMENTS_SCHEMA, [])
    assert collect_dicts(identify_document_languages(empty_df, model)) == []
    result_df = identify_document_languages(
        create_df_with_conflicting_columns(
            spark, DOCUMENTS_SCHEMA, [(1, GERMAN, None, None)]
        ),
        LanguageModel.fit(empty_df),
    )
    assert collect_sorted_tuples(result_df, "language", "kept") == [("und", False)]


def test_training_data_is_capped_at_sample_size(spark):
    def fit_and_sum_counts(n_copies: int):
        rows = [(doc_id, GERMAN, "de", None) for doc_id in range(n_copies)]
        return LanguageModel.fit(
            create_df_with_conflicting_columns(spark, DOCUMENTS_SCHEMA, rows),
            sample_size=5,
        ).counts.sum()

    assert fit_and_sum_counts(5) == fit_and_sum_counts(200)


def test_held_out_accuracy(spark, data_dir):
    documents_df = read_corpus(spark, data_dir, "documents")
    train_df, test_df = (
        documents_df.filter(f"pmod(xxhash64(text), 2) = {bucket}") for bucket in (0, 1)
    )
    predictions = collect_dicts(
        identify_document_languages(test_df, LanguageModel.fit(train_df)).join(
            test_df, "doc_id"
        )
    )
    assert sum(row["language"] == row["lang"] for row in predictions) > 0.98 * len(
        predictions
    )
    assert all(row["kept"] for row in predictions if row["n_chars"] > 200)


def test_classifies_all_sample_pages_and_documents(spark, data_dir):
    predictions = collect_dicts(corpus_languages(spark, data_dir))
    pages = {page["page_id"]: page for page in read_input_records(data_dir, "pages")}
    assert len(predictions) == len(pages) + len(
        read_input_records(data_dir, "documents")
    )
    n_correct = sum(
        f"/{row['language']}/" in pages[row["page_id"]]["url"]
        for row in predictions
        if row["doc_id"] is None
    )
    assert n_correct > 0.98 * len(pages)
