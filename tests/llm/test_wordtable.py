"""The table of words stays within its memory, and gives the same ids whatever it holds."""

import tracemalloc

from counterbook.llm.wordtable import WordTable


def test_short_words_stay_within_the_bound():
    table = WordTable(lambda words: ([len(w), int(w)] for w in words), max_bytes=4_000_000)
    tracemalloc.start()
    for i in range(0, 200_000, 1000):
        ids, counts = table.ids([map(str, range(i, i + 1000))])
        assert ids[-2:].tolist() == [len(str(i + 999)), i + 999] and counts.tolist() == [2000]
    assert tracemalloc.get_traced_memory()[1] < 8_000_000
    tracemalloc.stop()
