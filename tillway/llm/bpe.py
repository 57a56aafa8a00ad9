"""Byte-level BPE encoding and decoding, using a trie traversal over the distinct words.

Removing the last token from an encoding gives the encoding of the remaining prefix. It is
therefore enough to store the last token of each prefix, which can be computed from those of the
shorter prefixes. Each task inserts its uncached words into a trie and propagates this state
depth first, so a prefix shared by many words is encoded once. No shuffle is required.

Token ids are stored as little-endian unsigned 32-bit integers in a binary column, the format that
training data loaders memory-map.
"""

import json
import os
import re
from collections.abc import Iterable, Iterator
from itertools import filterfalse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from tillway.llm.pretokenizer import split_words
from tillway.llm.tasks import Columns, with_kernel_columns, decode_texts

_ID_BYTES = 4
_MAX_REMEMBERED = 300_000
_NO_MERGE = -1


class Vocabulary:
    """The tokens and merges of a byte-level BPE, read from a ``tokenizers`` JSON file.

    Attributes:
        spellings: Token bytes, indexed by token id.
        byte_ids: Token ids, indexed by byte value.
        merges: Maps each mergeable pair of ids to its merge rank and merged id.
        births: Maps each merged token to the rank and right id of the merge that produces it.
        specials: Maps each special token to its id. These are matched before pre-tokenization.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        _validate_byte_level_spec(spec)
        vocab = spec["model"]["vocab"]
        char_to_byte = _byte_alphabet()
        self.specials = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        id_to_bytes = {
            idx: bytes(map(char_to_byte.get, token)) for token, idx in vocab.items()
        }
        id_to_bytes.update(
            {idx: token.encode() for token, idx in self.specials.items()}
        )
        self.spellings = [
            id_to_bytes.get(idx, b"") for idx in range(max(id_to_bytes) + 1)
        ]
        self.byte_ids = [
            vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)
        ]

        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        self.births: dict[int, tuple[int, int]] = {}
        seen_ids = set(self.byte_ids)
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair, token = (vocab[left], vocab[right]), vocab[left + right]
            if token in seen_ids or not seen_ids.issuperset(pair):
                raise ValueError(
                    "every token must be made by one merge, of earlier tokens"
                )
            seen_ids.add(token)
            self.merges[pair], self.births[token] = (rank, token), (rank, vocab[right])

    @classmethod
    def named(cls, file_name: str, folder: str | None = None) -> "Vocabulary":
        """Load a vocabulary file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        return cls(os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name))

    def joined(self, prev_token: int, last: int) -> int:
        """Return the token that ``last`` merges into after an encoding ending in ``prev_token``.

        As merges are applied to the preceding text, its final token starts as a byte and becomes
        successively longer suffixes of ``prev_token``. ``last`` merges with the first suffix that
        it can before that suffix is merged to the left. Returns ``_NO_MERGE`` if there is none.
        """
        merged = _NO_MERGE
        suffix = prev_token
        rank_limit = len(self.merges)
        while True:
            rank, token = self.merges.get((suffix, last), (rank_limit, _NO_MERGE))
            if rank < rank_limit:
                merged = token
            if suffix not in self.births:
                return merged
            rank_limit, suffix = self.births[suffix]


class TrieCodec:
    """Encodes and decodes batches of texts, with a bounded cache of encoded words."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        special_tokens = sorted(vocabulary.specials, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self._spellings = pa.array([*vocabulary.spellings, b""], pa.large_binary())
        self._lengths = [len(token_bytes) for token_bytes in vocabulary.spellings]
        self._packed = [
            n.to_bytes(_ID_BYTES, "little") for n in range(len(self._lengths))
        ]
        self._words: dict[bytes, bytes] = {}
        self._joins: dict[int, int] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Encode each text as packed token ids."""
        segments, terminators, last_segments = [], [], []
        for parts in map(self._specials.split, texts):
            segments += parts[::2]
            terminators += [
                *(self._packed[self._vocabulary.specials[s]] for s in parts[1::2]),
                b"",
            ]
            last_segments.append(len(segments) - 1)
        words, placeholder_indices = split_words(segments)
        dict_encoded = words.dictionary_encode()
        encodings = self._encode_words(dict_encoded.dictionary.to_pylist())

        indices = dict_encoded.indices.to_numpy().copy()
        indices[placeholder_indices] = len(encodings) + np.arange(len(terminators))
        ids = pa.array(encodings + terminators, pa.large_binary()).take(indices)
        return _concat_groups(ids, placeholder_indices[last_segments] + 1)

    def decode(self, encodings: list[bytes]) -> list[str]:
        """Decode each sequence of packed token ids to text."""
        counts = [len(ids) // _ID_BYTES for ids in encodings]
        buffer = b"".join(
            ids[: count * _ID_BYTES] for ids, count in zip(encodings, counts)
        )
        tokens = self._spellings.take(
            np.minimum(np.frombuffer(buffer, "<u4"), len(self._lengths))
        )
        return [
            text.decode(errors="replace")
            for text in _concat_groups(tokens, np.cumsum(counts))
        ]

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        for cache in (self._words, self._joins):
            if len(cache) > _MAX_REMEMBERED:
                cache.clear()
        self._words.update(
            self._walk(build_trie(filterfalse(self._words.__contains__, words)))
        )
        return list(map(self._words.__getitem__, words))

    def _walk(self, trie: dict) -> Iterator[tuple[bytes, bytes]]:
        """Traverse the trie depth first, yielding each word with its packed token ids."""
        last_tokens: list[int] = []
        stack = [(0, edge, child) for edge, child in trie.items()]
        while stack:
            depth, edge, node = stack.pop()
            del last_tokens[depth:]
            if type(node) is dict:
                self._extend(last_tokens, edge)
                stack += [(depth + 1, edge, child) for edge, child in node.items()]
            else:
                self._extend(last_tokens, node[depth:])
                ids, end = [], len(node)
                while end:
                    token = last_tokens[end - 1]
                    ids.append(self._packed[token])
                    end -= self._lengths[token]
                yield node, b"".join(ids[::-1])

    def _extend(self, last_tokens: list[int], suffix: bytes) -> None:
        """Append the last token of each new prefix, using those of the shorter prefixes."""
        cache = self._joins
        lengths = self._lengths
        byte_ids = self._vocabulary.byte_ids
        for end, byte in enumerate(suffix, len(last_tokens)):
            token = byte_ids[byte]
            while (prev_end := end - lengths[token]) >= 0:
                pair = last_tokens[prev_end] << 32 | token
                merged = cache.get(pair)
                if merged is None:
                    merged = cache[pair] = self._vocabulary.joined(
                        last_tokens[prev_end], token
                    )
                if merged == _NO_MERGE:
                    break
                token = merged
            last_tokens.append(token)


def build_trie(words: Iterable[bytes]) -> dict:
    """Build a trie of distinct words as nested dictionaries keyed by a single byte.

    An empty key marks the end of a word. A subtree with only one word is stored as that word.
    """
    root: dict = {}
    for word in words:
        node, depth = root, 0
        while (
            child := node.setdefault(edge := word[depth : depth + 1], word)
        ) is not word:
            depth += 1
            if type(child) is bytes:
                child = node[edge] = {child[depth : depth + 1]: child}
            node = child
    return root


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, decode: bool = False
) -> DataFrame:
    """Tokenize each text without truncation, adding ``token_ids`` and ``n_tokens``.

    Null and empty texts produce no tokens. Special tokens in a text are mapped to their ids, but
    none are inserted. If ``decode`` is set, the ids are also decoded to ``decoded_text`` in the
    same pass. Rows are processed independently, so document ids may be null or duplicated.
    """
    codec = TrieCodec(vocabulary)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        encodings = codec.encode(decode_texts(batch))
        columns = [encodings, [len(ids) // _ID_BYTES for ids in encodings]]
        return [*columns, codec.decode(encodings)] if decode else columns

    output_schema = "token_ids binary, n_tokens long" + (
        ", decoded_text string" if decode else ""
    )
    return with_kernel_columns(docs, encode_batch, output_schema)


def decode_documents(encoded_docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded_text`` column; null decodes to an empty string.

    Unknown and truncated ids are skipped, and invalid UTF-8 becomes the replacement character.
    """
    codec = TrieCodec(vocabulary)
    return with_kernel_columns(
        encoded_docs,
        lambda batch: [codec.decode(batch.column("ids").to_pylist())],
        "decoded_text string",
        [coalesce("token_ids", lit(b"")).alias("ids")],
    )


def _concat_groups(parts: pa.LargeBinaryArray, end_offsets: np.ndarray) -> list[bytes]:
    groups = pa.LargeListArray.from_arrays(np.append(0, end_offsets), parts)
    return pc.binary_join(groups, pa.scalar(b"", pa.large_binary())).to_pylist()


def _byte_alphabet() -> dict[str, int]:
    """Map the characters used in vocabulary files to byte values.

    Printable bytes represent themselves; the rest use code points starting at U+0100.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unprintable = sorted(set(range(0x100)).difference(printable))
    return {chr(b): b for b in printable} | {
        chr(0x100 + n): b for n, b in enumerate(unprintable)
    }


def _validate_byte_level_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported)
        or any(
            t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]
        )
    ):
        raise ValueError(
            "only byte-level BPE without normalizer or affixes is supported"
        )
