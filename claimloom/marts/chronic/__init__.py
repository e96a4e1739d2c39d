"""Chronic conditions under two schemes: inclusion/exclusion rules and a condition family hierarchy."""
