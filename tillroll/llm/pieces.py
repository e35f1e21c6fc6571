"""Encode text with a SentencePiece model and keep where each piece came from.

The model's compiled character map rewrites the text first, always taking the
longest prefix it knows, and each written character keeps the place of the source
character that it stands for.  The rewritten text is then cut into pieces, so
this alignment projects every piece onto bytes of the source text, and the spans
of a text's pieces tile the source.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from tillroll.llm.character_map import Normaliser
from tillroll.llm.frames import text_slices

cloudpickle.register_pickle_by_value(sys.modules[Normaliser.__module__])
cloudpickle.register_pickle_by_value(sys.modules[text_slices.__module__])
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class PieceEncoder:
    """The ids of texts, and the byte of the source at which each piece ends."""

    def __init__(self, model: bytes):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.model.get_piece_size())
        self.sizes = np.array([1 if self.model.is_byte(i) else len(self.model.id_to_piece(i).encode()) for i in ids])
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.normalise = Normaliser(spec.normalizer_spec, spec.trainer_spec.treat_whitespace_as_suffix)
        # Cuts texts that are written already, so it must not change them again.
        written = spec.normalizer_spec
        written.precompiled_charsmap = b""
        written.add_dummy_prefix = written.remove_extra_whitespaces = written.escape_whitespaces = False
        self.cut = sentencepiece.SentencePieceProcessor(model_proto=spec.SerializeToString())

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        written = [self.normalise(text) for text in texts]
        cut = self.cut.encode([text for text, _ in written], return_type="numpy", num_threads=1)
        return [(ids, self.ends(text, *aligned, ids)) for text, aligned, ids in zip(texts, written, cut)]

    def ends(self, text: str, written: str, source: np.ndarray, ids: np.ndarray) -> np.ndarray:
        if not len(ids):
            return np.empty(0, np.int32)
        # Bytes of the source before each of its characters, and so before each written character.
        before = np.concatenate(([0], np.cumsum(_utf8_sizes(text))))[source]
        starts = np.concatenate(([0], np.cumsum(_utf8_sizes(written))))
        ends = np.cumsum(self.sizes[ids])
        character = np.searchsorted(starts, ends, side="right") - 1
        # A piece may end inside a character that is spelled in bytes: count from the character's start.
        inside = ends - starts[character]
        return np.minimum(before[character] + inside, before[np.minimum(character + (inside > 0), len(before) - 1)]).astype(np.int32)


def _utf8_sizes(text: str) -> np.ndarray:
    """The number of UTF-8 bytes of each character."""
    code = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return 1 + (code >= 0x80).astype(np.int8) + (code >= 0x800) + (code >= 0x10000)


def encode_pieces(docs: DataFrame, model_file: str, decode: bool = False) -> DataFrame:
    """(doc_id, ids, ends[, decoded]) for every row of ``docs``.

    Piece ``n`` has the id ``ids[n]`` and covers the source's UTF-8 bytes from
    ``ends[n - 1]``, or 0, up to ``ends[n]``; a piece that the character map
    added covers none.  There are no begin or end ids.  A null text is empty and
    has no pieces.  Repeated rows and rows with a null doc_id are encoded like
    others, and further columns are ignored.  With ``decode``, the text that the ids decode to is added.
    The model is read here and travels with the job.
    """
    model = Path(model_file).read_bytes()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model)
        for part in text_slices(batches, max_bytes=1 << 20):
            found = encoder.encode([text or "" for text in part.column("text").to_pylist()])
            offsets = np.concatenate(([0], np.cumsum([len(ids) for ids, _ in found]))).astype(np.int32)
            columns = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(values))) for values in zip(*found)]
            if decode:
                columns.append(pa.array(encoder.model.decode([ids for ids, _ in found], num_threads=1), pa.string()))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", "ids", "ends", "decoded"][: 1 + len(columns)])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(rows, f"doc_id {kind}, ids array<int>, ends array<int>" + (", decoded string" if decode else ""))
