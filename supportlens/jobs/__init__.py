"""Jobs: operators bound to a folder of Parquet tables.

Every job takes ``(spark, data_dir)`` plus optional keyword parameters and
returns a lazy DataFrame over the whole tables of that folder. Jobs that
write tables or checkpoints put them under the session's shared checkpoint
folder (see ``supportlens.session``).
"""
