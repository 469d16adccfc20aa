import re
from itertools import batched

import pytest
import zstandard

from escheat.llm import language
from escheat.llm.language import identify_languages, train_dictionaries
from tests.llm.corpus import SYLLABLES, make_edge_case_documents, generate_text, table


@pytest.fixture(scope="module")
def dictionaries(spark):
    rows = [
        (n, generate_text(n, 400, lang), lang, None)
        for lang in SYLLABLES
        for n in range(400 if lang == "aa" else 30)
    ]
    return train_dictionaries(
        table(spark, rows + make_edge_case_documents()),
        passages_per_language=40,
        passage_chars=400,
    )


def identify_text_languages(spark, dictionaries, *texts):
    return identify_languages(
        table(spark, [(text,) for text in texts], "text string"), dictionaries
    ).collect()


def test_dictionary_size_is_capped_per_language(dictionaries):
    assert list(dictionaries) == list(SYLLABLES)
    assert 30 * 300 < len(dictionaries["aa"]) <= 40 * 402


@pytest.mark.parametrize("n_words", [6, 200, 50_000])
def test_identifies_held_out_texts_of_any_length(spark, dictionaries, n_words):
    predictions = identify_text_languages(
        spark,
        dictionaries,
        *(generate_text("unseen", n_words, lang).upper() for lang in SYLLABLES),
    )
    assert [row.best_language for row in predictions] == list(SYLLABLES)
    assert all(0 < row.margin < 1 for row in predictions)


def test_training_uses_passages_from_entire_text(spark):
    text = " ".join(f"w{letter * 8}" for letter in "abcdefghijklmnopqrstuvwxyz")
    [content] = train_dictionaries(
        table(spark, [(1, text, "aa", None)]), passage_chars=20
    ).values()
    assert content.split() == text.encode().split()


def test_predictions_match_reference_compression(spark, dictionaries):
    def get_compressed_size(text, content):
        normalized = (
            f" {' '.join(re.findall('[a-z\x80-\U0010ffff]+', text.lower()))} ".encode()
        )
        params = zstandard.ZstdCompressionParameters.from_level(
            6, dict_size=len(content), min_match=4
        )
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=params)
        chunks = (bytes(chunk) + bytes(64) for chunk in batched(normalized, 1024))
        return sum(
            len(
                zstandard.ZstdCompressor(
                    dict_data=dictionary, compression_params=params
                ).compress(chunk)
            )
            for chunk in chunks
        )

    texts = [
        f"{generate_text(n, n, 'bb')}, 12 {generate_text(n, 300 - n, lang)}"
        for n in range(0, 300, 25)
        for lang in ("aa", "cc")
    ]
    for row in identify_text_languages(spark, dictionaries, *texts):
        (best_size, name), (second_size, _), _ = sorted(
            (get_compressed_size(row.text, content), name)
            for name, content in dictionaries.items()
        )
        assert (row.best_language, row.margin) == (
            name,
            (second_size - best_size) / second_size,
        )
        assert row.rejected == (row.margin < 0.02 or second_size - best_size < 2)


def test_prediction_uses_entire_text(spark, dictionaries):
    [row] = identify_text_languages(
        spark,
        dictionaries,
        f"{generate_text('x', 100, 'bb')} {generate_text('y', 500, 'cc')}",
    )
    assert (row.language, row.rejected) == ("cc", False)


def test_low_margin_prediction_is_rejected_but_keeps_best_language(spark, dictionaries):
    [tie] = identify_text_languages(
        spark,
        {"y": dictionaries["aa"], "x": dictionaries["aa"]},
        generate_text("unseen", 50),
    )
    [unknown] = identify_text_languages(spark, dictionaries, "совсем другой язык")
    assert tie[1:] == ("x", 0.0, True, "und")
    assert unknown.best_language in SYLLABLES and unknown.language == "und"


def test_texts_without_letters_are_undetermined(spark, dictionaries):
    assert {
        row[1:]
        for row in identify_text_languages(spark, dictionaries, None, "", " 12 ² ?!")
    } == {("und", 0.0, True, "und")}


def test_handles_zero_or_one_language(spark, dictionaries):
    assert (
        train_dictionaries(table(spark, []))
        == train_dictionaries(table(spark, [(1, "12", "aa", None)]))
        == {}
    )
    assert identify_text_languages(spark, {}, "words")[0].best_language == "und"
    assert (
        identify_text_languages(
            spark, {"aa": dictionaries["aa"]}, generate_text("unseen", 50)
        )[0].language
        == "aa"
    )


def test_rejects_too_many_languages(odd, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="3 languages"):
        train_dictionaries(odd)
