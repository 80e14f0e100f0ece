"""billforge: telecom billing data jobs expressed as Spark DataFrame operators.

The package turns source extracts of bills and charges, rule tables and landed
files into a consolidated ledger, reconciliations, billing reports, invoice
feeds and document manifests.  Every operator is a function from DataFrames to
DataFrames, so all customers, runs and periods are processed together in one
lazy plan that Catalyst optimises as a whole.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
