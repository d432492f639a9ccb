"""Fitted transforms, class balancing, boosted trees and model selection."""
