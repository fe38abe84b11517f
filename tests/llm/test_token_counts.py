from urllib.parse import unquote

import numpy as np
import pytest

from ridelake.llm.token_counts import count_tokens, index_documents, list_token_files
from tests.llm.support import table, with_conflicting_columns
from tests.support import assert_same_rows

SEPARATOR_TOKEN_ID = 258


def reference_index(name: str, tokens: list[int]) -> list[tuple]:
    documents, start = [], 0
    for position, token in enumerate(tokens):
        if token == SEPARATOR_TOKEN_ID:
            documents.append((name, len(documents), start, position - start, True))
            start = position + 1
    return documents + [(name, len(documents), start, len(tokens) - start, False)] * (
        start < len(tokens)
    )


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), ("<u2", 7), (">u4", 64), ("<u4", 10**6)]
)
def test_index_matches_sequential_scan_for_any_block_size(
    spark, tmp_path, dtype, block_tokens
):
    tokens_by_file = {
        "random.bin": np.random.default_rng(1).integers(250, 262, 500).tolist(),
        "empty.bin": [],
        "only separators.bin": [SEPARATOR_TOKEN_ID] * 9,
        "none+50%.bin": [5] * 30,
        "long.bin": [SEPARATOR_TOKEN_ID, *[7] * 400, SEPARATOR_TOKEN_ID, 7],
        # A read misaligned by one byte would decode these two tokens as the separator.
        "misleading.bin": [0x0200, 0x0001] * 7 + [SEPARATOR_TOKEN_ID],
    }
    for name, tokens in tokens_by_file.items():
        (tmp_path / name).write_bytes(
            np.array(tokens, dtype).tobytes() + (b"\x02" if name == "long.bin" else b"")
        )
    (tmp_path / "notes.txt").write_text("not tokens")

    index = index_documents(
        list_token_files(spark, str(tmp_path)), SEPARATOR_TOKEN_ID, dtype, block_tokens
    )

    actual = [
        (unquote(row.file.rpartition("/")[2]), *row[1:]) for row in index.collect()
    ]
    assert_same_rows(
        actual,
        [
            document
            for name, tokens in tokens_by_file.items()
            for document in reference_index(name, tokens)
        ],
    )


def test_totals_handle_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    file = tmp_path / "a.bin"
    file.write_bytes(
        np.array([1, 2, 3, SEPARATOR_TOKEN_ID, SEPARATOR_TOKEN_ID, 4], "<u2").tobytes()
    )
    rows = [
        (file.as_uri(), 12),
        (file.as_uri(), 12),
        (None, 4),
        ("file:/missing.bin", None),
    ]
    index = index_documents(
        with_conflicting_columns(table(spark, "file string, n_bytes long", rows)),
        SEPARATOR_TOKEN_ID,
    )
    assert_same_rows(count_tokens(index), [(file.as_uri(), 3, 4, 3), (None, 3, 4, 3)])


def test_handles_empty_directory_and_rejects_out_of_range_separator(spark, tmp_path):
    files = list_token_files(spark, str(tmp_path))
    assert index_documents(files, SEPARATOR_TOKEN_ID).collect() == []
    with pytest.raises(ValueError, match="must fit"):
        index_documents(files, 70_000)
