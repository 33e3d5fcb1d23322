"""Document fingerprints from spot signatures, based on Theobald et al., "SpotSigs".

Stop words are frequent in prose and rare in menus and banners. Each one is an anchor that, together with a short
chain of the content words after it, forms one signature. A fingerprint is a text's set of signatures, so an edit
changes only nearby signatures. Fingerprints are compared by Jaccard similarity, which is bounded by their length
ratio, so most comparisons are pruned before any signature is read.
"""

from __future__ import annotations

import base64
import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    octet_length,
    regexp_extract_all,
    row_number,
    size,
    when,
)

from clickmill.functions.arrays import bind_once
from clickmill.llm.batches import (
    EncodedWords,
    lengths_to_offsets,
    combine_hashes,
    list_array,
    to_numpy_arrays,
    map_texts,
    sorted_unique,
)
from clickmill.llm.rows import sanitize_text
from clickmill.llm.set_matching import DistinctSets
from clickmill.operators.lookups import attach_lookup
from clickmill.session import materialized

# The most common articles, prepositions, conjunctions and auxiliaries of English, French, German and Spanish.
STOP_WORDS = frozenset(
    """a an and are as at be by for from had has have in is it of on that the this to was were will with
    au avec dans de des du en est et la le les par pas pour que qui sont sur un une
    auf das dem den der die ein eine für im ist mit nicht sich sind und von zu
    al con del el es las lo los no para por se su una y""".split()
)

# Size of a signature hash in bytes, and its length in characters when base64-encoded.
_SIGNATURE_BYTES = 6
_SIGNATURE_CHARACTERS = 8
_SIGNATURE_MASK = np.uint64(256**_SIGNATURE_BYTES - 1)


@dataclass(frozen=True)
class SpotSignatureConfig:
    """Signature settings. A signature is an anchor followed by ``chain_length`` content words, ``distance`` apart.

    Text is split on whitespace, and words are normalised to lower-case letters and digits. Chains are truncated at
    the end of the text. A text in which no content word follows an anchor, such as a title or a script without
    spaces, falls back to character n-grams, so only the empty text has no signature.
    """

    anchors: frozenset[str] = STOP_WORDS
    chain_length: int = 2
    distance: int = 1

    def signatures(self, texts: pa.Array) -> pa.ListArray:
        """Return the distinct signatures of each text in ascending order."""
        tokens = EncodedWords.of(texts)
        normalised = pc.replace_substring_regex(
            pc.utf8_lower(tokens.vocabulary), r"[^\pL\pM\pN]+", ""
        )
        words = EncodedWords(normalised, tokens.codes, tokens.bounds).where(
            pc.binary_length(normalised).to_numpy() > 0
        )
        is_content = ~pc.is_in(
            normalised, pa.array(sorted(self.anchors), normalised.type)
        ).to_numpy(zero_copy_only=False)
        anchors = words.where(~is_content)
        content = words.where(is_content)

        is_content_token = is_content[words.codes]
        chain_starts = (
            np.cumsum(is_content_token)[~is_content_token] + self.distance - 1
        )
        has_chain = chain_starts < content.bounds[1:][anchors.owners()]
        chain_hashes = content.chains(self.chain_length, self.distance)[
            chain_starts[has_chain]
        ]
        spot_hashes = combine_hashes(chain_hashes, anchors.hashes()[has_chain])
        sets = [
            (
                spot_hashes[start:stop]
                if start < stop
                else _character_signatures(texts[i].as_py())
            )
            for i, (start, stop) in enumerate(
                pairwise(lengths_to_offsets(has_chain)[anchors.bounds])
            )
        ]
        return list_array(
            [sorted_unique(hashes & _SIGNATURE_MASK).view(np.int64) for hashes in sets]
        )


def fingerprint(
    text: Column, config: SpotSignatureConfig = SpotSignatureConfig()
) -> Column:
    """Encode the full text's signatures as one string, eight characters each. Null or empty text gives an empty string.

    The result depends only on the text and ``config``, so it can be stored and compared with later fingerprints.
    """

    def encode_signatures(texts: pa.Array) -> pa.Array:
        byte_arrays = (
            hashes.astype("<i8").view(np.uint8).reshape(-1, 8)
            for hashes in to_numpy_arrays(config.signatures(texts))
        )
        return pa.array(
            [
                base64.b64encode(arr[:, :_SIGNATURE_BYTES].tobytes())
                for arr in byte_arrays
            ],
            pa.string(),
        )

    return map_texts(encode_signatures, "string", text)


def fingerprint_similarity(
    left: Column, right: Column, min_similarity: float = 0.0
) -> Column:
    """Return the Jaccard similarity of two fingerprints. Null is treated as empty, and two empty fingerprints score 1.

    Similarities below ``min_similarity`` are returned as 0. Pairs ruled out by their lengths alone are not compared.
    """

    def compute_similarity(pair: Column) -> Column:
        sizes = [octet_length(pair[side]) / _SIGNATURE_CHARACTERS for side in (0, 1)]
        sets = [
            regexp_extract_all(pair[side], lit("." * _SIGNATURE_CHARACTERS), 0)
            for side in (0, 1)
        ]
        jaccard = bind_once(
            size(array_intersect(*sets)),
            lambda overlap: overlap / (sizes[0] + sizes[1] - overlap),
        )
        return (
            when(pair[0] == pair[1], 1.0)
            .when(least(*sizes) / greatest(*sizes) < min_similarity, 0.0)
            .otherwise(
                bind_once(
                    jaccard,
                    lambda value: when(value >= min_similarity, value).otherwise(0.0),
                )
            )
        )

    return bind_once(
        array(sanitize_text(left), sanitize_text(right)), compute_similarity
    )


def match_fingerprints(
    documents: DataFrame,
    threshold: float = 0.8,
    config: SpotSignatureConfig = SpotSignatureConfig(),
) -> DataFrame:
    """Cluster documents whose fingerprint similarity is at least ``threshold``, with no false negatives.

    Returns one row per ``doc_id``, with ``class_id`` (the smallest id in its connected component) and
    ``n_signatures``. Null and empty texts match each other. Rows with a null id are dropped, and rows that share an
    id are deduplicated to one of their texts. Empty input gives empty output. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie in (0, 1]")
    sets = DistinctSets.of(documents, config.signatures, list_array, "array<long>")
    classes = sets.classes(_candidate_groups(sets.summaries, threshold), threshold)
    return classes.select("doc_id", "class_id", col("size").alias("n_signatures"))


def _character_signatures(
    text: str, ngram_size: int = 6, sample_modulus: int = 4
) -> np.ndarray:
    """Return the hash of the first character n-gram and all n-gram hashes divisible by ``sample_modulus``."""
    code_points = np.frombuffer(
        text.encode("utf-32-le") + bytes(4 * ngram_size), np.uint32
    ).astype(np.uint64)
    hashes = np.ones(len(text), np.uint64)
    for offset in range(ngram_size):
        hashes = combine_hashes(hashes, code_points[offset : offset + len(text)])
    return np.concatenate([hashes[:1], hashes[hashes % sample_modulus == 0]])


def _candidate_groups(summaries: DataFrame, threshold: float) -> DataFrame:
    """Return overlapping candidate groups as ``group`` and ``set_id``, such that every matching pair shares a group.

    The inverted index is pruned in two ways. Prefix filtering indexes a set only under its rarest signatures, enough
    that any match must share one. Length filtering indexes it only in its own length partition and the next: each
    partition starts at ``1 / threshold`` times the previous one, so sets that are further apart cannot match.

    A boilerplate signature may occur in most sets, so per-signature values use a salted lookup to handle the skew.
    """
    sets = materialized(summaries.dropDuplicates(["set_id"]))
    postings = sets.select("set_id", "size", explode("summary").alias("signature"))
    frequencies = postings.groupBy("signature").count().where(col("count") > 1)
    frequency_window = Window.partitionBy("set_id").orderBy(
        desc("count"), desc("signature")
    )
    length_partition = floor(log("size") / (1e-9 - math.log(threshold)))
    index = materialized(
        attach_lookup(postings, frequencies, ["signature"], ["set_id"])
        .where(col("count").isNotNull())
        .withColumn("rank", row_number().over(frequency_window))
        .where(col("rank") / col("size") >= threshold)
        .select(
            "set_id",
            "signature",
            explode(array(length_partition, length_partition + 1)).alias("partition"),
        )
    )
    # Near-duplicates share many posting lists. Keying each list by its smallest id merges them into one group.
    join_keys = ["signature", "partition"]
    posting_lists = index.groupBy(*join_keys).agg(
        F.min("set_id").alias("group"), count("*").alias("sets")
    )
    with_groups = attach_lookup(
        index, posting_lists.where(col("sets") > 1).drop("sets"), join_keys, ["set_id"]
    )
    return (
        with_groups.where(col("group").isNotNull()).select("group", "set_id").distinct()
    )
