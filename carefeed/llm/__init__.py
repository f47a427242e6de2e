"""Jobs that prepare a text corpus for language-model training.

Every operator takes and returns DataFrames, so jobs can be chained; the
functions ending in a table folder argument read ``documents`` (and, where a
model is fitted, ``labels``) from that folder.
"""
