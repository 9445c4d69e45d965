"""Column expressions shared by the jobs."""
from sendready.functions.columns import *
