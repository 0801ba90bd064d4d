"""Operators that prepare a text corpus for training language models."""

import sys

from lexigraph import session

# Functions of this package run in Python workers that need not have it installed.
session.ship_by_value(sys.modules[__name__], session)
