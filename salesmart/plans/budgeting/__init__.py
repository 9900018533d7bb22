"""Jobs for budget preparation, budget-vs-actual tracking and planning."""
