"""Operations that prepare text corpora for language-model training.

Each module holds one operation: a general DataFrame function with its own
parameters, and a thin query of ``(spark, data_dir)`` that applies it to the
whole table it is meant for.  Nothing outside this package imports it.
"""
