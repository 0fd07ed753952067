"""Test content-defined chunking against a bytewise rolling hash, and removal of injected duplicate passages."""

from itertools import pairwise

from hypothesis import given
from hypothesis import strategies as st

from dealdesk.llm import substrings
from dealdesk.llm.substrings import find_chunk_boundaries, remove_repeated_passages
from tests.llm.corpora import (
    documents,
    edge_case_documents,
    generate_prose,
    collect_sorted_rows,
    with_conflicting_columns,
)


def split_into_chunks(text):
    return [
        text[start:end] for start, end in pairwise([0, *find_chunk_boundaries(text)])
    ]


@given(
    st.binary(max_size=300) | st.text("ab", max_size=300).map(str.encode),
    st.integers(1, 12),
)
def test_chunk_boundaries_are_local_minima_of_rolling_hash(text, radius):
    hashes, boundaries = [0], [0]
    for byte in text:
        hashes.append((2 * hashes[-1] + int(substrings._GEAR_TABLE[byte])) % 2**16)
    for end in range(1, len(text) + 1):
        is_interior = radius < end <= len(text) - radius
        is_local_min = is_interior and min(hashes[end - radius : end]) > hashes[
            end
        ] <= min(hashes[end + 1 : end + radius + 1])
        if is_local_min or end == len(text):
            while end - boundaries[-1] > 5 * radius:
                boundaries.append(
                    min(
                        range(
                            boundaries[-1] + radius + 1, boundaries[-1] + 5 * radius + 1
                        ),
                        key=hashes.__getitem__,
                    )
                )
            boundaries.append(end)
    assert find_chunk_boundaries(text, radius) == boundaries[1:]


def test_chunking_of_periodic_text_is_shift_invariant():
    periodic_text = b"again " * 60
    assert all(
        set(split_into_chunks(periodic_text)[1:-1])
        <= set(split_into_chunks(b"x" * shift + periodic_text))
        for shift in range(12)
    )


def test_insertion_changes_only_nearby_chunks():
    text = generate_prose(0, 2000).encode()
    edited_text = b"new start " + text[:5000] + b" inserted " + text[5000:]
    assert (
        len(set(split_into_chunks(text)) - set(split_into_chunks(edited_text)))
        <= 5
        < 300
        < len(split_into_chunks(text))
    )


def test_keeps_only_first_occurrence_of_passages_over_fifty_words(spark):
    passages = [generate_prose(1000 + n, 51) for n in range(150)]
    rows = [
        (
            n,
            f"{generate_prose(n, 20 + n % 50)} {passages[n % 150]} {generate_prose(500 + n, 30)}",
        )
        for n in range(300)
    ]
    rows += [
        (
            1000 + n,
            f"{generate_prose(2000 + n)} All rights reserved by the owner. {generate_prose(3000 + n)}",
        )
        for n in range(100)
    ]
    text_by_id = dict(rows)
    for row in remove_repeated_passages(
        documents(spark, rows).repartition(3)
    ).collect():
        original = text_by_id[row.doc_id]
        if not 150 <= row.doc_id < 300:
            assert (row.text, row.removed_chars, row.removed_spans) == (original, 0, [])
            continue
        ((start, end),) = row.removed_spans
        assert (
            row.text == original[:start] + original[end:]
            and row.removed_chars == end - start
        )
        assert (
            original[start:end] in text_by_id[row.doc_id - 150]
            and original[start - 1] == original[end - 1] == " "
        )
        assert end - start > len(passages[row.doc_id % 150]) - 220


def test_deduplicates_exact_copies_and_text_without_spaces(spark):
    cjk_text = "".join(chr(0x4E00 + n * n % 5003) for n in range(400))
    rows = [(n, generate_prose(9)) for n in range(300)] + [
        (300, f"😀{cjk_text}"),
        (301, f"あい{cjk_text}う"),
    ]
    rows_by_id = {
        row.doc_id: row
        for row in remove_repeated_passages(documents(spark, rows)).collect()
    }
    assert [rows_by_id[n].text for n in range(300)] == [generate_prose(9)] + [""] * 299
    assert (
        rows_by_id[300].removed_chars == 0
        and rows_by_id[301].removed_chars == 403 - len(rows_by_id[301].text) > 330
    )


def test_handles_edge_case_rows(spark):
    rows = [
        *edge_case_documents(),
        (None, generate_prose(2)),
        (7, generate_prose(8) * 3),
    ]
    docs = documents(spark, [*rows, (8, generate_prose(2)), (8, generate_prose(11))])
    docs = with_conflicting_columns(docs, "repeats", "identity", "removed_chars")
    result = remove_repeated_passages(docs)
    assert result.columns == [*docs.columns, "removed_spans"]
    assert collect_sorted_rows(result.select("doc_id", "text")) == sorted(
        [*rows, (8, ""), (8, generate_prose(11))], key=repr
    )
    assert remove_repeated_passages(documents(spark, [])).collect() == []
