"""Extract the main text of web pages with a recurrent block labeller (Leonhardt et al., 2020).

Each page is a sequence of leaf blocks, featurized by tag path and hashed words. A bidirectional
LSTM classifies each block in the context of the whole page, so a short line between paragraphs is
kept while a long one among reader comments is dropped.
"""

from collections.abc import Sequence
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, octet_length

from lanewise.llm.adam import Weights
from lanewise.llm.arrays import counts_to_offsets
from lanewise.llm.frames import bounded_sample
from lanewise.llm.html_blocks import featurize_blocks, parse_leaf_blocks
from lanewise.llm.html_layouts import Example, LayoutGenerator, self_labelled
from lanewise.llm.lstm import fit_lstm, predict_logits
from lanewise.llm.text import limit_arrow_batch_size, slices

_SLICE_BYTES = 2 * 2**20
_TRAINING_BLOCKS = 128


def fit_block_labeller(
    pages: DataFrame,
    max_pages: int = 200,
    max_page_bytes: int = 2**18,
    layouts: int = 2000,
    steps: int = 500,
    seed: int = 0,
) -> Weights:
    """Train the block labeller on unlabelled pages (``url``, ``html``).

    Samples up to ``max_pages`` pages of at most ``max_page_bytes`` each. The training set consists
    of the sampled pages whose labels can be inferred from their markup, plus ``layouts`` synthetic
    pages generated from the sample's words. If there are no pages, only synthetic ones are used.
    Training is deterministic.
    """
    eligible_pages = pages.select("url", "html").filter(
        octet_length("html") <= max_page_bytes
    )
    sample = sorted(
        row.html for row in bounded_sample(eligible_pages, "url", max_pages).collect()
    )
    parsed_pages = [parse_leaf_blocks(html) for html in sample]
    words = [
        word
        for blocks in parsed_pages
        for block in blocks
        for word in block.text.split()
    ]
    generator = LayoutGenerator(words, seed)
    synthetic_examples = [generator.example() for _ in range(layouts)]
    return fit_to_examples(
        [*filter(None, map(self_labelled, parsed_pages)), *synthetic_examples],
        steps,
        seed,
    )


def fit_to_examples(
    examples: Sequence[Example], steps: int = 500, seed: int = 0
) -> Weights:
    """Train the labeller on pairs of ``parse_leaf_blocks`` output and per-block content labels."""
    sequences = []
    for blocks, labels in examples:
        for start in range(0, len(blocks), _TRAINING_BLOCKS):
            chunk = slice(start, start + _TRAINING_BLOCKS)
            sequences.append(
                (featurize_blocks(blocks[chunk]), np.array(labels[chunk], np.float32))
            )
    return fit_lstm(sequences, steps, np.random.default_rng(seed))


def extract_main_text(pages: DataFrame, labeller: Weights) -> DataFrame:
    """Add a ``text`` column with the blocks of ``html`` classified as content, in document order.

    Blocks are joined with a single space, and long pages are not truncated. Null or empty HTML, or
    a page without an article, produces an empty string. Rows are processed independently, so
    duplicate rows and other columns are preserved. An existing ``text`` column is replaced.
    """

    def extract(html_array: pa.Array) -> pa.Array:
        chunks = slices([pa.record_batch({"html": html_array})], "html", _SLICE_BYTES)
        text_chunks = (
            extract_texts(chunk["html"].to_pylist(), labeller) for chunk in chunks
        )
        return pa.concat_arrays([pa.array(texts, pa.string()) for texts in text_chunks])

    return limit_arrow_batch_size(pages).withColumn(
        "text", arrow_udf(extract, "string")("html")
    )


def extract_texts(pages: Sequence[str | None], labeller: Weights) -> list[str]:
    """Return the main text of each HTML page."""
    parsed_pages = [parse_leaf_blocks(html) for html in pages]
    blocks = [block for page in parsed_pages for block in page]
    offsets = counts_to_offsets([len(page) for page in parsed_pages])
    is_content = (
        (predict_logits(labeller, featurize_blocks(blocks), offsets) > 0).tolist()
        if blocks
        else []
    )
    return [
        " ".join(
            block.text for block in compress(blocks[start:end], is_content[start:end])
        )
        for start, end in pairwise(offsets.tolist())
    ]
