"""The pieces of a public SentencePiece vocabulary."""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import sentencepiece

MODEL = "piece_bpe_32k.model"


@dataclass(frozen=True)
class Vocabulary:
    """Text pieces with a plain space for the word mark, their ids and scores, and
    the id of byte 0; those of the other bytes follow."""

    pieces: list[str]
    ids: list[int]
    scores: np.ndarray
    first_byte: int

    @property
    def unknown(self) -> float:
        """The score of a character that only bytes can spell."""
        return float(self.scores.min()) - 10


def load_vocabulary(model: str | None = None) -> Vocabulary:
    """Reads a model file; by default the one in the folder TOKENIZER_DIR.

    A merge vocabulary has ranks in place of scores.  Its pieces are scored by the
    logarithm of the share that Zipf's law gives their rank.
    """
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    read = sentencepiece.SentencePieceProcessor(model_file=model)
    special = [read.is_control(i) or read.is_unknown(i) or read.is_unused(i) or read.is_byte(i) for i in range(len(read))]
    ids = [i for i, odd in enumerate(special) if not odd]
    scores = np.array([read.get_score(i) for i in ids])
    if np.array_equal(scores, np.round(scores)):
        scores = -np.log(2 - scores)
        scores -= np.log(np.exp(scores).sum())
    return Vocabulary([read.id_to_piece(i).replace("▁", " ") for i in ids], ids, scores, read.piece_to_id("<0x00>"))
