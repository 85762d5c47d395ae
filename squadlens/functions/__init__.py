"""Column expressions used across the jobs (all JVM-side built-ins)."""

from squadlens.functions.dates import batch_stamp, contract_end_year, parse_joined
from squadlens.functions.money import is_bad_money, parse_money

__all__ = ["parse_money", "is_bad_money", "parse_joined", "batch_stamp", "contract_end_year"]
