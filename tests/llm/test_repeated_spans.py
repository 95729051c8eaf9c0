"""Test repeated span removal against a single-pass, set-based reference implementation."""

import re
from collections import Counter
from random import Random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
)
from tests.tables import collect_row_counts, collect_rows
from tillwork.llm.batches import Sentences, Words
from tillwork.llm.queries import texts_without_repeats
from tillwork.llm.repeated_spans import remove_repeated_spans


def split_sentences(text: str) -> list[str]:
    sentences = [""]
    for word, whitespace in re.findall(r"(\S*?[。؟][。؟」]*|\S+)(\s*)", text, re.ASCII):
        sentences[-1] += word + whitespace
        if "\n" in whitespace or re.search(r"[.!?][\"')\]]?\Z|[。؟]", word):
            sentences.append("")
    return list(filter(None, sentences))


def reference_remove_repeated_spans(texts: dict[int, str]) -> dict[int, str]:
    seen, cleaned = set(), {}
    for doc_id, text in sorted(texts.items()):
        sentences, removed_indices = split_sentences(text), set()
        for first in range(len(sentences)):
            words = []
            for last in range(first, len(sentences)):
                words += sentences[last].encode().split()
                if len(words) >= 25 or (len(words) >= 20 and last - first >= 2):
                    if b"".join(words) in seen:
                        removed_indices.update(range(first, last + 1))
                    seen.add(b"".join(words))
                    break
        remaining_text = "".join(
            sentence for i, sentence in enumerate(sentences) if i not in removed_indices
        )
        cleaned[doc_id] = re.match(r"\s*", text, re.ASCII)[0] + remaining_text
    return cleaned


@settings(deadline=None)
@given(st.lists(st.text('é.!" \n\xa0字。؟」\U0001f372', max_size=12), max_size=5))
def test_sentence_splitting_is_independent_of_adjacent_texts(texts):
    words = Words(pa.array(["sliced off", *texts])[1:], all_scripts=True)
    sentences = Sentences(words)
    actual = [
        str(words.data[start:end], "utf-8")
        for start, end in zip(sentences.starts, sentences.ends)
    ]
    expected = [
        (i, sentence)
        for i, text in enumerate(texts)
        for sentence in split_sentences(text)
    ]
    assert list(zip(sentences.texts, actual)) == expected


def test_removes_only_later_occurrences_of_spans_meeting_min_length(spark):
    passage = generate_text(1, 6)
    long_sentence = generate_text(2, 1, words=60)
    short_phrase = "Thanks. See you. Bye."
    texts = {
        1: f"{generate_text(3, 2)} {passage} {short_phrase}",
        2: f"{generate_text(4, 2)} {passage}\n{generate_text(5, 1)} {short_phrase}",
        3: f"{long_sentence} {generate_text(6, 1)} {long_sentence} {generate_text(7, 1)} {passage}",
        None: passage.replace(" ", "  "),
    }
    cleaned_df = remove_repeated_spans(documents(spark, texts.items()))
    assert set(
        collect_rows(cleaned_df, "doc_id", "text", "removed_passages", "removed_chars")
    ) == {
        (1, texts[1], 0, 0),
        (
            2,
            f"{generate_text(4, 2)} {generate_text(5, 1)} {short_phrase}",
            1,
            len(passage) + 1,
        ),
        (
            3,
            f"{long_sentence} {generate_text(6, 1)} {generate_text(7, 1)} ",
            2,
            len(long_sentence + passage) + 1,
        ),
        (None, "", 1, len(texts[None])),
    }


def test_removes_repeated_spans_in_text_without_spaces(spark):
    rng = Random(0)
    text = "".join(
        "".join(rng.choices("山川田日月火水木金土", k=15)) + "。" for _ in range(40)
    )
    docs = documents(
        spark,
        [(1, text), (2, text), (3, "谢谢。再见。好的。"), (4, "谢谢。再见。好的。")],
    )
    assert sorted(
        collect_rows(remove_repeated_spans(docs), "doc_id", "removed_chars")
    ) == [(1, 0), (2, 640), (3, 0), (4, 0)]


def test_uses_three_sentence_spans_when_span_words_is_none(spark):
    short_text = "Thanks. See you. Bye. "
    long_text = generate_text(2, 2, words=60)
    docs = documents(
        spark,
        [(1, f"{short_text}One. {long_text}"), (2, f"{short_text}Two. {long_text}")],
        ["removed_chars"],
    )
    cleaned_df = remove_repeated_spans(docs, span_words=None).orderBy("doc_id")
    assert collect_rows(cleaned_df, "text", "removed_chars") == [
        (f"{short_text}One. {long_text}", 0),
        (f"Two. {long_text}", len(short_text)),
    ]


def test_edge_case_rows_and_empty_input_are_unchanged(odd_docs, no_docs):
    assert collect_row_counts(remove_repeated_spans(odd_docs)) == Counter(
        (*row, *CONFLICTING_COLUMNS, 0, 0) for row in EDGE_CASE_ROWS
    )
    assert remove_repeated_spans(no_docs).collect() == []


def test_sample_matches_reference(spark, sample, sample_docs):
    texts = {row["doc_id"]: row["text"] for row in sample_docs}
    assert (
        dict(collect_rows(texts_without_repeats(spark, sample), "doc_id", "text"))
        == reference_remove_repeated_spans(texts)
        != texts
    )
