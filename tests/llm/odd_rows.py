"""Rows and helpers that several tests share."""

import re

#: Rows made up for the tests: NULLs, no words, odd white space, accents, repeats, a long word, a clashing column.
ODD_TEXTS = [None, "", " \t\n", "a", "Éa É b", "x" * 5000, "one two  three\nfour\x0bfive\x1fsix", "same text here", "same text here", "A-1 b_2 c.3 ?!"]


def ascii_lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)
