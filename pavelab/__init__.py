"""Explain a measured outcome from the conditions around it, on Spark.

The pavement study (rut depth from monthly weather and annual truck traffic)
is the shipped configuration: ``pavelab.plans`` holds its jobs, built from
the generic operators in ``pavelab.operators`` and the column expressions in
``pavelab.functions``.
"""

__version__ = "0.1.0"
