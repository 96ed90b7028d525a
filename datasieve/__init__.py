"""datasieve: declarative data-quality contracts and ETL jobs on Spark.

Raw CSV extracts are read as text, judged by table contracts whose column
rules compile to built-in Spark expressions, split into kept and rejected
rows, gated on quality thresholds and published as (partitioned) Parquet.
"""

from .contracts import CONTRACTS, Check, Contract, contract_for
from .functions.rules import Rule

__all__ = ["CONTRACTS", "Check", "Contract", "Rule", "contract_for"]
