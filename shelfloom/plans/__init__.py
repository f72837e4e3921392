"""Reporting and planning jobs, with one package per business domain.

Each module defines DataFrame transformations, followed by the jobs that apply them to an input
directory. A job is called as ``job(spark, data_dir)``; those that export files or reports also
take an ``out_dir``.
"""
