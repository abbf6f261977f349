"""Marketplace operators: lazy DataFrame plans over a Marketplace."""
