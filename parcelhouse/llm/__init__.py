"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Operators take and return DataFrames. Unless documented otherwise, they return each input row exactly once with all
its columns. An added column overwrites any input column of the same name; no other name collisions can occur.
"""
