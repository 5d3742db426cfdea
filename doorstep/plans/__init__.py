"""Job plans: how the operators are wired into loads, marts and reports."""
