"""The encoder that keeps the ids of words: the same ids as the library's, and bounded memory."""

import tracemalloc
from itertools import islice, product
from string import ascii_lowercase

from peerwatch.llm.queries import vocabulary_path
from peerwatch.llm.token_files import WordEncoder


def test_line_breaks_and_punctuation_give_the_ids_of_the_library():
    encoder = WordEncoder(vocabulary_path())
    texts = [
        "One line ends.\nThe next begins; a third,\nétat and (this)\n",
        "two\n\nbreaks, don't\nstop 12.\nNow a.\r\nb",
        "tab\tin words \n before a break\n and after it,\n\n  end. ",
        "the dogs'\nsay it's\n's so\nand\n",
        "",
        "\n",
    ]
    for _ in range(2):
        found = encoder(texts)
        assert found == encoder._encode(texts)


def test_the_words_of_a_long_corpus_take_bounded_memory():
    encoder = WordEncoder(vocabulary_path())
    words = map("".join, product(ascii_lowercase, repeat=4))
    tracemalloc.start()
    try:
        while some := list(islice(words, 20_000)):
            encoder([" ".join(["a", *some, *(f"{w}," for w in some)])])
        used = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert used < 50 << 20
