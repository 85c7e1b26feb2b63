"""Column expressions shared by operators, jobs and streams."""
from bidscope.functions.units import wei_to_double, wei_to_eth, zero_wei

__all__ = [ "wei_to_double", "wei_to_eth", "zero_wei"]
