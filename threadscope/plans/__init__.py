"""Named analyses over a data directory.

Every plan is a function ``(spark, data_dir, ...) -> DataFrame`` that applies operators and jobs to the tables of
:class:`threadscope.sources.tables.Tables`. Keyword arguments default to the settings of the ongoing study. Plans that
write files take ``output``, which defaults to a new directory under the shared checkpoint directory.
"""
