"""Synthetic texts and shared test helpers."""

import random
import struct

DOCUMENTS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "a",
    "It's  O'Neil's   dog,\tisn't it?\n\n  Yes: 12,345.67 ",
    "İstanbul ΟΔΟΣ Straße ǅ e\u0301 \u0301x",
    "日本語のテキスト 😀👩‍👩‍👧 \U0010ffff",
    "nul\x00 bell\x07 \x1c\x1f nbsp\u00a0next\u0085line\u2028▁piece <unk>",
    "before<|endoftext|>after <|startoftext|>",
    "x" * 3000,
    "repeated row",
    "repeated row",
]


def prose(num_words: int, seed: int, vocab_size: int = 5000) -> list[str]:
    """Sample words uniformly from a synthetic vocabulary."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(num_words)]


def edited(words: list[str], num_edits: int, seed: int) -> str:
    """Replace ``num_edits`` randomly chosen words with new ones and join the result into a string."""
    edit_positions = set(random.Random(seed).sample(range(len(words)), num_edits))
    return " ".join(
        f"edit{seed}at{i}" if i in edit_positions else word
        for i, word in enumerate(words)
    )


def as_ids(packed: bytes) -> list[int]:
    """Decode little-endian 32-bit integers into a list of token IDs."""
    return list(struct.unpack(f"<{len(packed) // 4}i", packed))


def as_bytes(ids: list[int]) -> bytes:
    """Encode token IDs as little-endian 32-bit integers. Inverse of :func:`as_ids`."""
    return struct.pack(f"<{len(ids)}i", *ids)


def reference_components(nodes, edges):
    """Map each node to the smallest ID in its connected component, computed by merging sets."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


LONG_TEXT = "\n".join(" ".join(prose(20, line)) for line in range(10_000))
