"""Extract jobs and bookkeeping reports built on partitioned reads."""
