import zlib

import pytest

from tests.comparing import records, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    read_table_rows,
    write_corpus,
)
from tramlake.llm import queries
from tramlake.llm.language import MIN_MARGIN, fit_dictionaries, identify_language


@pytest.fixture(scope="module")
def dictionaries():
    labelled = [
        (generate_text(seed, 120, language), language)
        for language in SYLLABLES
        for seed in range(20)
    ]
    texts, languages = zip(
        *labelled,
        (generate_text("mislabelled", 120, "east"), "north"),
        (None, "west"),
        ("text", None)
    )
    return fit_dictionaries(documents(texts, lang=languages))


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    true_labels = dict(read_table_rows(sample_dir, "documents", "doc_id", "lang"))
    result = records(queries.language_id(spark, sample_dir))
    held_out = [row for row in result if row["held_out"]]
    assert {row["doc_id"] for row in held_out} == {
        doc_id for doc_id in true_labels if zlib.crc32(b"%d" % doc_id) % 3 == 1
    }
    assert sum(
        row["lang_pred"] == true_labels[row["doc_id"]] for row in held_out
    ) > 0.96 * len(held_out)
    assert all(0 <= row["score"] <= 1 for row in result)
    assert sum(row["rejected"] for row in result) < 0.02 * len(result)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out = [zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in range(30)]
    languages = ["east" if is_held_out else "north" for is_held_out in held_out]
    docs = [
        {
            "doc_id": doc_id,
            "text": generate_text(doc_id, 50, language),
            "lang": language,
        }
        for doc_id, language in enumerate(languages)
    ]
    assert set(
        rows(queries.language_id(spark, write_corpus(tmp_path, docs)), "lang_pred")
    ) == {("north",)}


def test_mixed_and_unknown_languages_have_low_margin(dictionaries):
    assert (
        dictionaries.classify(generate_text("new", 100, "south").upper()).margin
        > 5 * MIN_MARGIN
    )
    assert (
        dictionaries.classify("Съешь же ещё этих мягких французских булок").margin
        < MIN_MARGIN
    )
    mixed_texts = [
        generate_text("a", north_words, "north")
        + generate_text("b", 200 - north_words, "east")
        for north_words in range(80, 120, 4)
    ]
    assert min(dictionaries.classify(text).margin for text in mixed_texts) < MIN_MARGIN


def test_classifier_uses_full_text_and_tolerates_label_noise(dictionaries):
    assert (
        dictionaries.classify(
            generate_text(1, 3000, "north") + generate_text(2, 9000, "east")
        ).language
        == "east"
    )
    assert (
        dictionaries.classify(generate_text("mislabelled", 120, "east")).language
        == "east"
    )


def test_only_texts_without_letters_are_undetermined(dictionaries):
    docs = documents(EDGE_CASE_TEXTS * 2, score=["old"] * 2 * len(EDGE_CASE_TEXTS))
    result = [
        row[1:]
        for row in rows(
            identify_language(docs, dictionaries), "doc_id", "lang_pred", "rejected"
        )
    ]
    assert sorted(dictionaries.languages) == sorted(SYLLABLES)
    assert result[:4] == [("und", True)] * 4
    assert all(language in SYLLABLES for language, _ in result[4:7])
    assert result[:7] == result[7:]
