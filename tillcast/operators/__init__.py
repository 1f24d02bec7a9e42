"""DataFrame transformations.

Most take ``keys``, the columns that identify a series. Empty ``keys`` means one company-wide
series, and null keys are treated as ordinary values. A *series* DataFrame has the keys, the month
``ds`` (its first day) and the total ``y``, with one row per month and no gaps within a series.
"""
