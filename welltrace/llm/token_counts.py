"""Count the tokens of whole texts without making their ids."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from .frames import add_text_columns
from .pieces import Pieces


def count_tokens(
    docs: DataFrame, text_col: str = "text", limit: int = 512, tokenizer: str | None = None, keep: list[str] | None = None,
) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    Each distinct pre-token of a batch is tokenised once; its piece count is
    joined to the pre-tokens of each document there and summed. So nothing is
    shuffled, and no group of documents or frequent word meets in one task. A
    null text counts as an empty one: 0 bytes, 0 tokens. Input columns with the names
    of the new ones are replaced. ``tokenizer`` is a tokenizer file; unset, it
    is ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    def make():
        pieces = Pieces(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))

        def count(texts: pa.Array) -> list[pa.Array]:
            parts = [pieces.counts(texts.slice(k, 500).to_pylist()) for k in range(0, len(texts), 500)]
            n = np.concatenate(parts)
            return [pc.binary_length(texts), pa.array(n), pa.array(n > limit)]

        return count

    return add_text_columns(docs, text_col, make, "n_bytes bigint, n_tokens bigint, over_limit boolean", keep)
