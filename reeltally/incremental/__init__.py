"""Stored tables that are updated incrementally, without reprocessing earlier loads.

Every merge rule here is commutative and idempotent: loads can be applied in any order, individually
or together, and reapplying one has no effect.
"""
