"""Byte-level BPE encoding and decoding, with encoding work shared across common word prefixes.

Dropping the last token of a BPE encoding leaves the encoding of the remaining bytes, so each prefix
only needs its last token: the unique token ending there that forms a valid BPE pair with the
preceding token (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).

The distinct uncached words of a batch are inserted into a trie. A depth-first traversal derives each
node's last token from its ancestors, so a shared prefix is encoded once. No shuffle is required.
"""

import json
import math
import re
import struct
from collections.abc import Callable, Iterable, Iterator
from functools import cache, cached_property, lru_cache
from itertools import chain, count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.llm.columns import build_list_array, map_batches, sanitize_text

_BATCH_BYTES = 1 << 20
_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_PAIRS = 200_000
_SINGLE_BYTES = [bytes([byte]) for byte in range(256)]
_NON_BMP_PATTERN = re.compile("[\U00010000-\U0010ffff]")


class BytePairCodec:
    """Column functions that encode and decode text using a byte-level BPE tokenizer file.

    Output matches the tokenizers library without added special tokens, truncation or padding.
    Files with a normalizer, or with a different model or pre-tokenizer type, are rejected.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        vocabulary = Vocabulary(json.loads(Path(path).read_bytes()))
        self._vocabulary = spark.sparkContext.broadcast(vocabulary)

    def encode(self, text_col: str = "text") -> Column:
        """Encode each text as token ids. Null or empty text produces an empty array.

        Special token strings in the text are encoded as their special token ids.
        """
        broadcast_vocab = self._vocabulary
        return map_batches(
            sanitize_text(text_col),
            lambda texts: broadcast_vocab.value.encode(texts),
            "array<int>",
            _BATCH_BYTES,
        )

    def decode(self, ids: Column) -> Column:
        """Decode each array of token ids, keeping special tokens. A null array produces null.

        Null and unknown ids are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
        """
        broadcast_vocab = self._vocabulary
        return map_batches(
            ids, lambda id_lists: broadcast_vocab.value.decode(id_lists), "string"
        )

    def round_trip(self, text_col: str = "text") -> Column:
        """Encode and decode each text in one worker, returning a struct of `ids` and `decoded`."""
        broadcast_vocab = self._vocabulary

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = broadcast_vocab.value.encode(texts)
            return pa.StructArray.from_arrays(
                [ids, broadcast_vocab.value.decode(ids)], ["ids", "decoded"]
            )

        return map_batches(
            sanitize_text(text_col),
            encode_and_decode,
            "ids array<int>, decoded string",
            _BATCH_BYTES,
        )


class Trie:
    """A byte-level trie of distinct words, stored in depth-first order.

    Words are inserted in sorted order, and each adds one branch: the length of the prefix it shares
    with the previous word, its remaining bytes, and the word itself.
    """

    def __init__(self, words: Iterable[str]) -> None:
        self.branches: list[tuple[int, bytes, str]] = []
        self._last_path = b""
        for word in sorted(words):
            self._insert(word)

    def _insert(self, word: str) -> None:
        path, prefix_length = word.encode(), 0
        for previous_byte, byte in zip(self._last_path, path):
            if previous_byte != byte:
                break
            prefix_length += 1
        self.branches.append((prefix_length, path[prefix_length:], word))
        self._last_path = path


class Vocabulary:
    """The tokens and merges of a tokenizer file, with a per-worker cache of encoded words."""

    def __init__(self, config: dict) -> None:
        _require_plain_byte_level(config)
        ids = config["model"]["vocab"]
        alphabet = _build_byte_alphabet()
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        token_bytes = [b""] * (max([*ids.values(), *added_tokens.values()]) + 2)
        for token, token_id in (ids | added_tokens).items():
            in_alphabet = all(char in alphabet for char in token)
            token_bytes[token_id] = (
                bytes(map(alphabet.get, token)) if in_alphabet else token.encode()
            )
        self._spellings = pa.array(token_bytes, pa.binary())
        self._packed = [
            struct.pack("<i", token_id) for token_id in range(len(token_bytes))
        ]

        self._ranks: dict[tuple[int, int], int] = {}
        # The (rank, left, right) merge that produces each token. Single bytes rank before any merge.
        self._origins = {ids[char]: (-1, 0, 0) for char in alphabet}
        for rank, merge in enumerate(config["model"]["merges"]):
            head, tail = merge.split(" ") if isinstance(merge, str) else merge
            left, right = ids[head], ids[tail]
            if left not in self._origins or right not in self._origins:
                raise ValueError(
                    f"The merge of {head!r} and {tail!r} precedes one of its parts"
                )
            if self._stay_apart(left, right):
                self._origins[ids[head + tail]] = rank, left, right
            self._ranks[left, right] = rank

        tokens = {
            token_bytes[token_id]: (len(token_bytes[token_id]), token_id)
            for token_id in self._origins
        }
        # Map each token prefix to the (length, id) of every token that is a suffix of it.
        self._stems = {
            prefix: tuple(
                tokens[prefix[start:]]
                for start in range(len(prefix))
                if prefix[start:] in tokens
            )
            for prefix in {
                token[: end + 1] for token in tokens for end in range(len(token))
            }
        }
        longest_first = map(re.escape, sorted(added_tokens, key=len, reverse=True))
        self._special_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self._word_pattern = _word_pattern()
        self._known = {
            token: self._packed[token_id] for token, token_id in added_tokens.items()
        }

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        word_cache = self._known
        word_lists = [self._words(text) for text in texts.to_pylist()]
        word_cache.update(
            self._walk(
                Trie(set(chain.from_iterable(word_lists)).difference(word_cache))
            )
        )
        packed = [b"".join(map(word_cache.__getitem__, words)) for words in word_lists]
        # Evict the newest entries first, since words first seen later tend to be the rarest.
        for _ in range(len(word_cache) - _MAX_CACHED_WORDS):
            word_cache.popitem()
        return build_list_array(
            [len(ids) // 4 for ids in packed], np.frombuffer(b"".join(packed), "<i4")
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        unknown_id = len(self._spellings) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        token_bytes = self._spellings.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        joined = pc.binary_join(build_list_array(lengths, token_bytes), b"").to_pylist()
        texts = [content.decode(errors="replace") for content in joined]
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )

    def _words(self, text: str) -> list[str]:
        """Pre-tokenize text into special tokens and words. Merges never cross these boundaries."""
        words = []
        for position, part in enumerate(self._special_pattern.split(text)):
            if position % 2:
                words.append(part)
            elif part.isascii() or not _NON_BMP_PATTERN.search(part):
                words += self._word_pattern.findall(part)
            else:
                masked = _NON_BMP_PATTERN.sub(
                    lambda match: _classify_character(match[0]), part
                )
                words += [
                    part[slice(*match.span())]
                    for match in self._word_pattern.finditer(masked)
                ]
        return words

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether BPE encodes the concatenated bytes of two tokens as that same pair.

        Their merges are undone in reverse rank order. The pair is valid unless, at some step, the
        two sub-tokens at the boundary could have merged before the merge just undone.
        """
        ranks = self._ranks
        token_merges = self._origins
        rank_limit = math.inf
        while ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_tail = token_merges[left]
            right_rank, right_head, _ = token_merges[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_tail
            elif right_rank >= 0:
                # When the same merge applies at two positions, the leftmost is applied first.
                rank_limit, right = right_rank + 1, right_head
            else:
                return True
        return False

    @cached_property
    def _stay_apart_remembered(self) -> Callable[[int, int], bool]:
        return lru_cache(_MAX_CACHED_PAIRS)(self._stay_apart)

    def _walk(self, trie: Trie) -> Iterator[tuple[str, bytes]]:
        """Traverse the trie depth first, yielding each word with its packed token ids.

        `path` holds the state of every node from the root down: its last token id, the state where
        that token starts, and the longest suffix of its bytes that is also a token prefix.
        """
        token_prefixes = self._stems
        is_valid_pair = self._stay_apart_remembered
        packed = self._packed
        root = None, None, b""
        path = [root]
        for prefix_length, branch_bytes, word in trie.branches:
            del path[prefix_length + 1 :]
            suffix = path[-1][2]
            for byte in branch_bytes:
                suffix += _SINGLE_BYTES[byte]
                while (candidates := token_prefixes.get(suffix)) is None:
                    suffix = suffix[1:]
                for length, token_id in candidates:
                    previous_state = path[-length]
                    if previous_state is root or is_valid_pair(
                        previous_state[0], token_id
                    ):
                        break
                path.append((token_id, previous_state, suffix))
            ids, state = [], path[-1]
            while state is not root:
                token_id, state, _ = state
                ids.append(packed[token_id])
            yield word, b"".join(reversed(ids))


def _build_byte_alphabet() -> dict[str, int]:
    """Build the tokenizer's character-to-byte mapping. Visible characters keep their code point."""
    extra_code_points = count(256)
    return {
        chr(
            byte
            if chr(byte).isprintable() and byte != ord(" ")
            else next(extra_code_points)
        ): byte
        for byte in range(256)
    }


@cache
def _classify_character(character: str) -> str:
    """Return a representative letter, digit, symbol or tab that pre-tokenizes like `character`.

    Uses the tokenizers library because its Unicode tables may differ from this Python version's.
    """
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    return next(
        (
            char_class
            for char_class in "a0!"
            if len(pre_tokenize(char_class + character)) == 1
        ),
        "\t",
    )


@cache
def _word_pattern() -> re.Pattern:
    """Build the pre-tokenizer regex for contractions, words, numbers, symbols and whitespace."""
    chars_by_class = {char_class: [] for char_class in "a0!\t"}
    for code_point in chain(range(0xD800), range(0xE000, 0x10000)):
        chars_by_class[_classify_character.__wrapped__(chr(code_point))].append(
            chr(code_point)
        )
    letter, digit, _, space = (
        re.escape("".join(chars)) for chars in chars_by_class.values()
    )
    return re.compile(
        f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{digit}]+| ?[^{space}{letter}{digit}]+"
        f"|[{space}]+(?![^{space}])|[{space}]+"
    )


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")
