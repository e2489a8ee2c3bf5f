"""Consistency rules. Use ``rosterlens.rules.audit`` to run any subset of them."""
