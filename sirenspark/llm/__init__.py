"""Operators that prepare text for training language models.

Each module holds one operator with its own general interface. Every
operator takes whole texts, treats a null text as the module says, and
returns one result row per input row unless its docstring says otherwise.
"""
