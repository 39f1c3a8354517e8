"""Text batches are read in slices that lose no row and cut no text."""

from __future__ import annotations

import pyarrow as pa

from shelfwise.llm import text_hash


def test_slices_hold_every_row_whole_and_in_order():
    texts = ["short", None, "", "x" * (3 * text_hash.PIECE), "é", "y" * (text_hash.PIECE - 1), "zz", "zz"]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["doc_id", "text"])
    empty = batch.slice(0, 0)
    slices = list(text_hash.all_pieces([empty, batch, batch.slice(2)], "text"))
    assert [row for piece in slices for row in piece.to_pylist()] == batch.to_pylist() + batch.slice(2).to_pylist()
    assert all(piece.num_rows == 1 or sum(len((t or "").encode()) for t in piece.column("text").to_pylist())
               <= text_hash.PIECE for piece in slices)
