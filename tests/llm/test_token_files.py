import random

import numpy as np

from tagloom.llm.token_files import count_tokens


def test_documents_across_blocks(spark, scratch):
    pick, expected = random.Random(1), set()
    for name in ("a.bin", "b.bin", "empty.bin"):
        lengths = [] if name == "empty.bin" else [pick.choice([0, 1, 5, 40]) for _ in range(50)]
        tokens, start = [], 0
        for i, n in enumerate(lengths):
            expected.add((name, i, start, n, True))
            tokens += [7] * n + [0]
            start += n + 1
        if name == "b.bin":
            expected.add((name, 50, start, 3, False))
            tokens += [7] * 3
        np.array(tokens, np.uint16).tofile(f"{scratch}/{name}")
    assert {tuple(r) for r in count_tokens(spark, scratch, 0, block_bytes=32).collect()} == expected
