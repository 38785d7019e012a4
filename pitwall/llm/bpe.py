"""Token ids of whole texts by public tokenizer files."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np

#: Texts that a library gets at a time.
BATCH = 64
#: How byte-level BPE splits a text: contractions, then letters, digits or signs with a space before them, then white space.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

Encode = Callable[[str], np.ndarray]


def _byte_of_letter() -> dict[str, int]:
    """Byte-level BPE files write printable Latin-1 bytes as themselves and the others, in order, from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


def _as_ranks(parts: dict) -> Encode | None:
    """A byte-level BPE run by tiktoken, which takes a quarter of the time for the same ids.

    None if the file asks for anything that ranks can't express."""
    import tiktoken

    model, split = parts["model"], parts["pre_tokenizer"] or {}
    plain = parts["normalizer"] is None and split.get("type") == "ByteLevel" and split.get("use_regex", True)
    if model.get("type", "BPE") != "BPE" or not plain or split.get("add_prefix_space") or model.get("ignore_merges"):
        return None
    added = parts["added_tokens"]
    if any(x["single_word"] or x["lstrip"] or x["rstrip"] for x in added):
        return None
    special = {x["content"]: x["id"] for x in added}
    vocab = {x: n for x, n in model["vocab"].items() if x not in special}
    merged = [vocab["".join(x if isinstance(x, list) else x.split(" "))] for x in model["merges"]]
    if merged != sorted(merged) or len(vocab) != 256 + len(merged):
        return None
    byte = _byte_of_letter()
    ranks = {bytes(byte[c] for c in x): n for x, n in vocab.items()}
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
    return lambda text: encoding.encode_to_numpy(text, allowed_special="all")


@cache
def encoder(path: str) -> Callable[[list[str | None]], Iterator[np.ndarray]]:
    """A function from texts to their token ids, loaded once for each file and Python worker.

    ``.json`` files are read as the tokenizers library reads them, ``.model`` files by
    sentencepiece. Texts are encoded whole and nothing is added, truncated or padded;
    strings of special tokens inside a text are handled as the library does by default.
    NULL counts as the empty text."""
    if path.endswith(".model"):
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_file=path)
        return _in_batches(lambda texts: pieces.encode(texts, num_threads=1))
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(path)
    model.no_truncation()
    model.no_padding()
    if one := _as_ranks(json.loads(model.to_str())):
        return lambda texts: (one(x or "") for x in texts)
    return _in_batches(lambda texts: [x.ids for x in model.encode_batch_fast(texts, add_special_tokens=False)])


def _in_batches(encode: Callable[[list[str]], list[list[int]]]) -> Callable[[list[str | None]], Iterator[np.ndarray]]:
    def ids(texts: list[str | None]) -> Iterator[np.ndarray]:
        for start in range(0, len(texts), BATCH):
            for x in encode([x or "" for x in texts[start : start + BATCH]]):
                yield np.asarray(x, np.uint32)

    return ids
