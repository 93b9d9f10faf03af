"""Batch and streaming analytics jobs on PySpark.

``sources``, ``functions``, ``operators``, ``streaming`` and ``plans`` provide shared utilities.
``candy``, ``trips``, ``fire``, ``devices``, ``flights`` and ``employees`` each contain the reports
and jobs for one dataset.
"""

__version__ = "0.1.0"
