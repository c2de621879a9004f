"""The encoder's path against every way of cutting short texts into pieces."""

from itertools import product

import sentencepiece

from casebook.llm.piece_viterbi import Encoder, last_cut

PIECES = [("a", -3.0, 0), ("b", -4.0, 1), ("ab", -5.5, 2), ("ba", -9.0, 3), ("aba", -7.25, 4), ("cb", -2.0, 5), ("▁", -1.0, 6), ("▁a", -3.5, 7)]
SCORES = {piece: score for piece, score, _ in PIECES}
NAMES = {i: piece for piece, _, i in PIECES}
MISSING = min(SCORES.values()) - 10


def best_score(word: str) -> float:
    """The highest total of all cuts; a character without a piece of its own may stand alone."""
    if not word:
        return 0.0
    heads = {word[:n]: SCORES[word[:n]] for n in range(1, len(word) + 1) if word[:n] in SCORES}
    heads.setdefault(word[0], MISSING)
    return max(score + best_score(word[len(head) :]) for head, score in heads.items())


def test_path_has_the_best_score_of_all_cuts():
    encoder = Encoder(PIECES, list(range(100, 356)))
    for n in range(1, 6):
        for chars in product("abc ", repeat=n):
            text = "".join(chars)
            ids = encoder.encode(text).tolist()
            shown = "".join(NAMES.get(i) or chr(i - 100) for i in ids)
            assert shown == "▁" + text.replace(" ", "▁")
            assert sum(SCORES[NAMES[i]] if i in NAMES else MISSING for i in ids) == best_score(shown)


def merged(text: str) -> list[str]:
    """Merges the best pair, the leftmost among equals, until none is left."""
    parts = list(text)
    while pairs := [(-RANKS[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in RANKS]:
        at = min(pairs)[1]
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts


# "cca" can never be made, as neither "cc" nor "ca" is a piece.
RANKS = {"ba": 0.0, "aa": -1.0, "ab": -2.0, "aab": -3.0, "abab": -4.0, "baba": -5.0, "aaaa": -6.0, "cca": -7.0, "▁": -8.0, "▁a": -9.0, "a": -10.0, "b": -11.0, "c": -12.0}


def test_path_of_merges_equals_merging():
    cuts = {p: cut for p in RANKS if (cut := last_cut(p, RANKS)) or len(p) == 1}
    assert "cca" not in cuts
    pieces = [(p, s, i) for i, (p, s) in enumerate(RANKS.items())]
    encoder = Encoder([x for x in pieces if x[0] in cuts], list(range(100, 356)), cuts)
    names = {i: p for p, _, i in pieces}
    for n in range(1, 8):
        for chars in product("abcd", repeat=n):
            text = "".join(chars)
            assert [names.get(i) or chr(i - 100) for i in encoder.encode(text).tolist()] == merged("▁" + text)


def test_words_stay_whole_where_pieces_join_letters_and_punctuation():
    pieces = [("a", -3.0, 0), (".", -3.0, 1), ("a.", -1.0, 2), ("▁", -1.0, 3), ("-", -2.0, 4), ("]", -2.0, 5)]
    encoder = Encoder(pieces, list(range(100, 356)))
    assert encoder.encode("a. a-]a.").tolist() == [3, 2, 3, 0, 4, 5, 2]
    assert list(encoder) == ["▁a.", "▁a", "-]", "a."]
