"""SentencePiece encoding and decoding of whole texts through a table of distinct marked words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cardforge.llm.chunk_tables import PieceTable, read_model, table_for
from cardforge.llm.texts import add_columns, strings

FIELDS = [
    T.StructField("n_tokens", T.LongType()),
    T.StructField("token_ids", T.BinaryType()),
    T.StructField("decoded", T.StringType()),
]


def encode_pieces(docs: DataFrame, model_path: str, keep: list[str] | None = None) -> DataFrame:
    """Append ``n_tokens``, ``token_ids`` (little-endian unsigned 32-bit, with the begin and end
    ids) and ``decoded``, the text that the library decodes from them.

    Every row gets a result of its own, repeated rows too.  A null text counts as empty and has
    the begin and end ids only.  Existing columns with these three names are replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_model(model_path))

    def compute(part: pa.RecordBatch) -> list:
        table = table_for(PieceTable, model.value)
        processor = table.processor
        begin, end = (np.array([i], "<u4").tobytes() for i in (processor.bos_id(), processor.eos_id()))
        coded = [begin + ids + end for ids in table.encode(strings(part.column("text")))]
        decoded = [processor.decode(np.frombuffer(ids, "<u4").tolist()) for ids in coded]
        return [
            pa.array([len(ids) // 4 for ids in coded], pa.int64()),
            pa.array(coded, pa.binary()),
            pa.array(decoded, pa.string()),
        ]

    return add_columns(docs, compute, FIELDS, keep)
