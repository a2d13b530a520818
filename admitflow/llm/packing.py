"""Packing of documents into fixed-length training sequences.

Every partition keeps a fixed number of open windows. A document goes to the
open window it fills best; when it fits in none and no slot is free, its head
tops up the fullest window, which is emitted full. What is still open at a
partition's end is merged in a second, bounded pass, whose tail is cut at
powers of two, so no sequence needs padding.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from admitflow.llm.common import stored, text_or_empty
from admitflow.llm.tokens import default_tokenizer, encoder
from admitflow.session import ship_package

ID_BYTES = 4
MERGED_PARTITIONS = 64        # partitions whose open windows one merge task takes
MERGE_PASS = 1 << 62          # sets the sequence ids of the merge pass apart
PIECE = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, open boolean"


class Windows:
    """Open windows of one partition; ``rows`` collects pieces of emitted ones."""

    def __init__(self, size: int, slots: int, first_id: int):
        self.size, self.slots, self.next_id = size, slots, first_id
        self.open: list[list] = []           # [free tokens, pieces]
        self.rows: list[tuple] = []

    def _emit(self, pieces: list[tuple], still_open: bool = False) -> None:
        offset = 0
        for doc, start, ids, doc_tokens in pieces:
            length = len(ids) // ID_BYTES
            self.rows.append((doc, start, length, ids, doc_tokens, self.next_id, offset, still_open))
            offset += length
        self.next_id += 1

    def _add(self, window: list, piece: tuple) -> None:
        window[0] -= len(piece[2]) // ID_BYTES
        window[1].append(piece)
        if window[0] == 0:
            self.open = [w for w in self.open if w is not window]
            self._emit(window[1])

    def place(self, doc, start: int, ids: bytes, doc_tokens: int) -> None:
        while ids:
            length = len(ids) // ID_BYTES
            fitting = [w for w in self.open if w[0] >= length]
            if fitting:
                return self._add(min(fitting, key=lambda w: w[0]), (doc, start, ids, doc_tokens))
            if length >= self.size:
                cut = self.size
                self._emit([(doc, start, ids[:cut * ID_BYTES], doc_tokens)])
            elif len(self.open) < self.slots:
                self.open.append([self.size, []])
                cut = 0
            else:
                fullest = min(self.open, key=lambda w: w[0])
                cut = fullest[0]
                self._add(fullest, (doc, start, ids[:cut * ID_BYTES], doc_tokens))
            start, ids = start + cut, ids[cut * ID_BYTES:]

    def leave_open(self) -> None:
        for _free, pieces in self.open:
            self._emit(pieces, still_open=True)
        self.open = []

    def close(self) -> None:
        """Join what is open into full sequences and a tail of powers of two."""
        rest = [p for _free, pieces in self.open for p in pieces]
        total = sum(len(p[2]) // ID_BYTES for p in rest)
        self.open = []
        while total:
            room = self.size if total >= self.size else 1 << (total.bit_length() - 1)
            total -= room
            taken = []
            while room:
                doc, start, ids, doc_tokens = rest.pop(0)
                head, tail = ids[:room * ID_BYTES], ids[room * ID_BYTES:]
                taken.append((doc, start, head, doc_tokens))
                room -= len(head) // ID_BYTES
                if tail:
                    rest.insert(0, (doc, start + len(head) // ID_BYTES, tail, doc_tokens))
            self._emit(taken)

    def take_rows(self) -> list[tuple]:
        rows, self.rows = self.rows, []
        return rows


def pack(docs: DataFrame, tokenizer: str | None = None, size: int = 2048, slots: int = 32,
         end_id: int = 1, payload: dict[str, F.Column] | None = None,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document in a sequence of at most ``size`` tokens.

    Returns doc_id, start, length, doc_tokens, sequence_id, offset and the
    columns of ``payload``: expressions over a piece's ``ids`` (little-endian
    unsigned 32-bit), by default the ids themselves. A document is its token
    ids followed by ``end_id``, so empty and null texts are one token; repeated
    rows are packed each on their own, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    path = tokenizer or default_tokenizer()
    payload = payload or {"ids": F.col("ids")}
    end = end_id.to_bytes(ID_BYTES, "little")
    key = T.StructField("doc_id", docs.schema[id_col].dataType)
    schema = T.StructType([key, *T.StructType.fromDDL(PIECE).fields])

    def fill(batches):
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(schema)
        windows = Windows(size, slots, TaskContext.get().partitionId() << 32)
        encode = encoder(path).encode
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py()) + end
                windows.place(doc, 0, ids, len(ids) // ID_BYTES)
                if len(windows.rows) >= 5_000:
                    yield _batch(windows.take_rows(), arrow)
        windows.leave_open()
        yield _batch(windows.take_rows(), arrow)

    def merge(table: pa.Table) -> pa.Table:
        table = table.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
        first = table.column("sequence_id")[0].as_py()
        windows = Windows(size, slots, MERGE_PASS + first)
        for r in table.to_pylist():
            windows.place(r["doc_id"], r["start"], r["ids"], r["doc_tokens"])
        windows.close()
        return pa.Table.from_batches([_batch(windows.take_rows(), table.schema)])

    pieces = (docs.select(F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text"))
              .mapInArrow(fill, schema))
    keys = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"]
    derived = [c.alias(name) for name, c in payload.items()]
    # Ids are kept only where the merge still needs them.
    first = stored(pieces.select(*keys, *derived, "open", F.when(F.col("open"), F.col("ids")).alias("_ids")),
                   "packed")
    merged = (first.where("open")
              .select("doc_id", "start", "length", F.col("_ids").alias("ids"), "doc_tokens",
                      "sequence_id", "offset", "open")
              .groupBy(F.expr(f"shiftright(sequence_id, 32) div {MERGED_PARTITIONS}"))
              .applyInArrow(merge, schema))
    return (first.where("NOT open").select(*keys, *payload)
            .unionByName(merged.select(*keys, *derived)))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
