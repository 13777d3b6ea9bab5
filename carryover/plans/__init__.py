"""Jobs composed from the operators.

Every public job is a function of ``(spark, source_dir, **parameters)`` that
returns a lazy DataFrame. Parameters default to the values the migration
uses (cutoff period, sentinel ids, code-set ids, batch sizes).
"""
