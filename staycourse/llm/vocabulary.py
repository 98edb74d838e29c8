"""Load pretrained tokenizer vocabularies. The files are only needed on the driver."""

import json
import os
from dataclasses import dataclass
from pathlib import Path

import sentencepiece

BYTE_BPE_FILE = "byte_bpe_50k.json"


def resolve_tokenizer_path(
    filename: str = BYTE_BPE_FILE, folder: str | None = None
) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)


def _unicode_to_bytes() -> dict[str, int]:
    """Map byte-level BPE characters back to bytes.

    Visible Latin-1 bytes are encoded as themselves; the rest use code points starting at U+0100.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(code): byte for code, byte in enumerate(remapped, start=256)
    }


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level BPE tokenizer's JSON definition and its mappings from token ID to bytes."""

    definition: str
    pieces: dict[int, bytes]
    added: dict[int, bytes]

    @classmethod
    def load(cls, path: str) -> "ByteBpe":
        """Load a ``tokenizers`` JSON file. The tokenizer must not alter the input text."""
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added = config["added_tokens"]
        if (
            config["model"]["type"] != "BPE"
            or config["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added
            )
        ):
            raise ValueError(
                f"{path} is not a byte-level BPE that leaves texts as they are"
            )
        byte_map = _unicode_to_bytes()
        vocab = config["model"]["vocab"].items()
        pieces = {
            token_id: bytes(map(byte_map.__getitem__, piece))
            for piece, token_id in vocab
        }
        return cls(
            definition,
            pieces,
            {token["id"]: token["content"].encode() for token in added},
        )


@dataclass(frozen=True)
class WordPieces:
    """Word-initial and continuation subwords. ``marker`` is prepended to words before matching."""

    opening: frozenset[bytes]
    continuing: frozenset[bytes]
    marker: bytes = b""

    @classmethod
    def load(cls, path: str) -> "WordPieces":
        """Load a byte-level ``.json``, a SentencePiece ``.model``, or a WordPiece text file."""
        if path.endswith(".json"):
            bpe = ByteBpe.load(path)
            return cls._marked(set(bpe.pieces.values()) - set(bpe.added.values()), b" ")
        if path.endswith(".model"):
            model = sentencepiece.SentencePieceProcessor(model_file=path)
            special_checks = (model.is_control, model.is_unknown, model.is_byte)
            ids = (
                i
                for i in range(len(model))
                if not any(check(i) for check in special_checks)
            )
            return cls._marked(
                {model.id_to_piece(i).encode() for i in ids}, "▁".encode()
            )
        lines = Path(path).read_bytes().split()
        return cls(
            frozenset(line for line in lines if not line.startswith(b"##")),
            frozenset(line[2:] for line in lines if line.startswith(b"##")),
        )

    @classmethod
    def _marked(cls, pieces: set[bytes], marker: bytes) -> "WordPieces":
        word_initial = frozenset(piece for piece in pieces if piece.startswith(marker))
        return cls(word_initial, frozenset(pieces - word_initial), marker)
