"""Compare text expressions with Python's regular expressions and Unicode tables. All texts are synthetic."""

import math
import random
from collections import Counter

import pytest

from msgscan.functions import text
from msgscan.operators import language
from msgscan.operators.tfidf import Vocabulary, with_plain_words
from msgscan.plans import features
from msgscan.plans.text import morpheme_tokens
from msgscan.sources.tables import create_small_df
from tests.awkward_tables import TEXTS
from tests.plain_python import normalized, extract_unigrams_and_bigrams
from tests.support import (
    assert_same_rows,
    collect_by_key,
    collect_rows,
    read_table_rows,
    write_tables,
)


def messages(spark, texts):
    return create_small_df(spark, enumerate(texts), "row_id bigint, message string")


def evaluate_expression(spark, expression, texts) -> list:
    rows_by_id = collect_by_key(
        messages(spark, texts).select("row_id", expression.alias("value")), "row_id"
    )
    return [rows_by_id[row_id]["value"] for row_id in range(len(texts))]


@pytest.fixture(scope="module")
def jumbles() -> list[str | None]:
    fragments = [
        "http://",
        "HTTPS://",
        "www.",
        "@",
        "-",
        ".",
        "_",
        "010",
        "1234",
        "５６７８",
        "٣",
        "a",
        "É",
        "İ",
        "ß",
        "²",
    ]
    fragments += [
        " ",
        "\n",
        "\x1f",
        "\x85",
        " ",
        " ",
        "​",
        "́",
        "가",
        "가",
        "🎁",
        "𝒜",
        "ﬁ",
    ]
    rng = random.Random(1)
    return [
        *TEXTS,
        "ΟΔΟΣ ΣΑΣ",
        *("".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(3_000)),
    ]


def test_normalize_matches_python(spark, jumbles):
    assert evaluate_expression(spark, text.normalize("message"), jumbles) == list(
        map(normalized, jumbles)
    )


def test_tokens_are_normalized_words_longer_than_one_character(spark, jumbles):
    expected = [
        [word for word in normalized(message).split() if len(word) > 1]
        for message in jumbles
    ]
    assert evaluate_expression(spark, text.tokens("message"), jumbles) == expected


def test_whitespace_handling_matches_python(spark, jumbles):
    texts = [message for message in jumbles if message is not None]
    assert evaluate_expression(spark, text.word_count("message"), texts) == [
        len(message.split()) for message in texts
    ]
    assert evaluate_expression(spark, text.strip("message"), texts) == [
        message.strip() for message in texts
    ]


def test_very_long_token_is_processed_without_truncation(spark):
    assert evaluate_expression(
        spark, text.tokens("message"), ["가" * 500_000 + " a@b"]
    ) == [["가" * 500_000, "EMAIL"]]


@pytest.mark.parametrize(
    ("tables", "size"), [("data_dir", 5_000), ("data_dir", 700), ("awkward_dir", 5_000)]
)
def test_tfidf_matches_brute_force(spark, request, tables, size):
    input_dir = request.getfixturevalue(tables)
    counts_by_doc = {
        row["row_id"]: Counter(extract_unigrams_and_bigrams(row["message"]))
        for row in read_table_rows(input_dir, "labelled_messages")
    }
    term_counts = Counter(
        term for terms in counts_by_doc.values() for term in terms.elements()
    )
    doc_freq = Counter(term for terms in counts_by_doc.values() for term in terms)
    selected_terms = sorted(
        sorted(
            (term for term in doc_freq if doc_freq[term] >= 2),
            key=lambda term: (-term_counts[term], term),
        )[:size]
    )
    idf = {
        term: math.log((1 + len(counts_by_doc)) / (1 + doc_freq[term])) + 1
        for term in selected_terms
    }

    vocabulary = [
        {
            "term": term,
            "term_index": index,
            "term_count": term_counts[term],
            "doc_freq": doc_freq[term],
            "idf": idf[term],
        }
        for index, term in enumerate(selected_terms)
    ]
    assert_same_rows(
        collect_rows(features.tfidf_vocabulary(spark, input_dir, size)), vocabulary
    )

    weights = []
    for row_id, terms in counts_by_doc.items():
        tfidf = {
            term: (1 + math.log(tf)) * idf[term]
            for term, tf in terms.items()
            if term in idf
        }
        norm = math.hypot(*tfidf.values())
        weights += [
            {
                "row_id": row_id,
                "term": term,
                "tf": terms[term],
                "weight": tfidf[term] / norm,
            }
            for term in tfidf
        ]
    assert_same_rows(
        collect_rows(features.tfidf_sublinear(spark, input_dir, size)), weights
    )


def test_truncated_vocabulary_matches_vocabulary_fitted_at_same_size(spark):
    documents = with_plain_words(
        messages(spark, ["bb aa cc cc", "dd bb ee", "aa ff"]), "message"
    )
    assert Vocabulary.fit(documents).most_frequent(4) == Vocabulary.fit(documents, 4)


def test_texts_without_vocabulary_terms_have_no_weights(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, labelled_messages=[{"row_id": 1}, {"row_id": 2, "message": "once"}]
    )
    assert features.tfidf_sublinear(spark, input_dir).isEmpty()


def stem_texts(spark, input_dir, texts) -> list[list[str]]:
    rows = [
        {"row_id": row_id, "message": message} for row_id, message in enumerate(texts)
    ]
    rows_by_id = collect_by_key(
        morpheme_tokens(spark, write_tables(input_dir, labelled_messages=rows)),
        "row_id",
    )
    return [rows_by_id[row_id]["tokens"] for row_id in range(len(texts))]


def test_stemmer_splits_particles_and_restores_dictionary_forms(spark, tmp_path):
    expected = {
        "주문이 체결되었습니다.": ["주문", "체결", "되다"],
        "쿠폰을 확인하세요": ["쿠폰", "확인", "하다"],
        "학교에서 밥을 먹었어요": ["학교", "에서", "먹다"],
        "가을 전문가가 곧바로 문 앞에 차를": ["가을", "전문가", "곧바로"],
        "승강기가 멈춥니다": ["승강기", "멈추다"],
        "예약이 잡혔습니다": ["예약", "잡히다"],
        "관리비는 4200원입니다": ["관리비", "4200", "이다"],
        "특가 문의 한도": ["특가", "문의", "한도"],
        "FREE spins www.a.example": ["free", "spins", "URL"],
        "입금되었다 확인했고 보냈던": ["입금", "되다", "확인", "하다", "보내다"],
        "주문 전문가를 승강기도 예약합니다": [
            "주문",
            "전문가",
            "승강기",
            "예약",
            "하다",
        ],
        None: [],
    }
    assert stem_texts(spark, tmp_path, list(expected)) == list(expected.values())


@pytest.mark.usefixtures("as_on_a_cluster")
def test_stemmer_preserves_noun_endings_that_resemble_particles(spark, tmp_path):
    nouns = ["대출한도", "상담문의", "수신동의", "검사결과"]
    texts = [" ".join(nouns), "대출한도가 검사결과를", "전문 전문가 전문가와"]
    assert stem_texts(spark, tmp_path, texts) == [
        nouns,
        ["대출한도", "검사결과"],
        ["전문", "전문가", "전문가"],
    ]


def test_custom_analyzer_falls_back_to_whitespace_tokens_on_error(spark, tmp_path):
    def make_analyzer():
        return lambda normalized_text: {"가나다라": ["가나", "다", "다라"]}[
            normalized_text
        ]

    rows = [
        {"row_id": 1, "message": "가나다라!"},
        {"row_id": 2, "message": "It fails, a lot"},
        {"row_id": 3},
    ]
    rows_by_id = collect_by_key(
        morpheme_tokens(
            spark, write_tables(tmp_path, labelled_messages=rows), make_analyzer
        ),
        "row_id",
    )
    assert [rows_by_id[row_id]["tokens"] for row_id in (1, 2, 3)] == [
        ["가나", "다라"],
        ["it", "fails", "lot"],
        [],
    ]


def test_linguistic_profile(spark):
    texts = [
        "주문이 3건 도착했습니다. OK",
        "고객센타 무.료 ㅋㅋ",
        None,
        *(f"고객센터 주문 {i}" for i in range(language.TYPO_RATIO)),
    ]
    profiles = collect_by_key(
        language.linguistic_profile(messages(spark, texts), "row_id", "message"),
        "row_id",
    )
    pos_counts = {
        name: round(profiles[0][f"{name}_ratio"] * 7)
        for name in ("noun", "predicate", "particle", "number", "foreign")
    }
    assert pos_counts == {
        "noun": 3,
        "predicate": 1,
        "particle": 1,
        "number": 1,
        "foreign": 1,
    }
    assert (
        profiles[0]["sentences"],
        profiles[0]["words_per_sentence"],
        profiles[0]["clauses_per_sentence"],
    ) == (2, 2.0, 0.5)
    assert [profiles[row_id]["spelling_errors"] for row_id in range(4)] == [0, 3, 0, 0]
    assert set(profiles[2].values()) == {2, 0}


def test_spelling_errors_are_unaffected_by_duplicate_rows_or_word_length(spark):
    long_word = "donaudampfschifffahrtsgesellschaftskapitaenswitwe"
    texts = [
        "고객센타",
        long_word[:-1],
        *(f"고객센터 {long_word} {i}" for i in range(language.TYPO_RATIO)),
    ]
    for repeats in (1, 25):
        profile_df = language.linguistic_profile(
            messages(spark, texts * repeats), "row_id", "message"
        ).orderBy("row_id")
        assert [row.spelling_errors for row in profile_df.collect()] == [
            1,
            1,
            *[0] * language.TYPO_RATIO,
        ] * repeats


def test_part_of_speech_ratios_sum_to_one(spark, awkward_dir):
    for row in collect_rows(features.linguistic_features(spark, awkward_dir)):
        assert sum(
            value for name, value in row.items() if name.endswith("_ratio")
        ) == pytest.approx(min(row["morphemes"], 1))
