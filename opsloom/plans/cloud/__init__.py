"""Jobs for cloud resources, covering their declared (template) and actual (inventory) state."""
