"""Inventory, logistics, incidents and site resource consumption."""
