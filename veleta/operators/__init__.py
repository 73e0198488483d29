"""Table operators: DataFrame-to-DataFrame transformations.

Missing measurements are null, never NaN; the readers in :mod:`veleta.sources` guarantee this. City
names are compared exactly, so case, whitespace and accents matter. Duplicate observations are
counted unless an operator documents otherwise.
"""
