-- Change details of monetised products listed by name on fresh pages.
WITH listings_now AS (
  WITH ids AS (
    SELECT id AS entity_id, cms_page_id, cms_component_entity_id AS comp, published_content AS content
    FROM cms_entities WHERE cms_component_prop_id IN (83, 382) AND published_content IS NOT NULL
  ), types AS (
    SELECT DISTINCT cms_component_entity_id AS comp, published_content AS product_type
    FROM cms_entities
    WHERE cms_component_prop_id IN (81, 381) AND published_content IS NOT NULL
      AND published_content IN (SELECT product_type FROM product_master
                                WHERE product_type NOT IN ('Electricity', 'PrepaidTravelCard', 'HomeLoanBrokerReferral'))
  ), l AS (
    SELECT ids.*, types.product_type FROM ids JOIN types USING (comp)
    WHERE comp IN (SELECT id FROM cms_components WHERE hidden = 0)
  ), listings AS (
    SELECT DISTINCT pm.product_id, pm.provider_name AS provider, pm.product_name,
      coalesce(p.page_updated_at, p.published_at) AS page_last_updated,
      (CASE WHEN p.page_updated_at IS NULL
              OR date_diff('day', p.page_updated_at::DATE, DATE '2026-06-20') < 180
              OR starts_with(lower(p.path), '/best') THEN 3 ELSE 1 END)::INTEGER AS recency,
      'https://compare.example' || p.path AS page_link,
      a.name AS page_author, coalesce(u.name, 'unknown') AS last_updater, t.name AS template, l.product_type
    FROM l JOIN cms_pages p ON p.id = l.cms_page_id AND p.is_published = 1
    LEFT JOIN product_master pm ON pm.product_type = l.product_type
         AND pm.product_id = TRY_CAST(CASE WHEN regexp_full_match(trim(l.content), '[+-]?[0-9]+') THEN trim(l.content) END AS BIGINT)
    LEFT JOIN cms_users u ON u.id = p.updater_id
    LEFT JOIN cms_templates t ON t.id = p.cms_template_id
    LEFT JOIN cms_authors_pages ap ON ap.cms_page_id = p.id
    LEFT JOIN cms_authors a ON a.id = ap.cms_author_id
  )
  SELECT * FROM listings
), earning AS (
  SELECT product_type, product_id FROM link_versions WHERE active = 1 AND created_at > TIMESTAMP '2026-04-22'
  UNION
  SELECT product_type, product_id FROM links WHERE active = 1 AND NOT ends_with(product_type, 'Version')
), deep AS (
  SELECT product_type, product_id,
    CASE
      WHEN product_type = 'HomeLoan' THEN 'compare.example/home-loans/information/' || lower(replace(provider_name, ' ', '-')) || '/' || lower(replace(product_group_name, ' ', '-')) || '/' || product_group_id::VARCHAR || '?id=' || product_id::VARCHAR
      WHEN product_type = 'TermDeposit' THEN 'compare.example/term-deposits/information/' || lower(replace(provider_name, ' ', '-')) || '/' || lower(replace(product_group_name, ' ', '-')) || '/' || product_group_id::VARCHAR || '?id=' || product_id::VARCHAR
      WHEN product_type = 'SavingsAccount' THEN 'compare.example/savings-accounts/information/' || lower(replace(provider_name, ' ', '-')) || '/' || lower(replace(product_group_name, ' ', '-')) || '/' || product_group_id::VARCHAR || '?id=' || product_id::VARCHAR
      WHEN product_type = 'BankAccount' THEN 'compare.example/bank-accounts/information/' || lower(replace(provider_name, ' ', '-')) || '/' || lower(replace(product_group_name, ' ', '-')) || '/' || product_group_id::VARCHAR || '?id=' || product_id::VARCHAR
      WHEN product_type = 'PersonalLoan' THEN 'compare.example/personal-loans/information/' || lower(replace(provider_name, ' ', '-')) || '/' || lower(replace(product_group_name, ' ', '-')) || '/' || product_group_id::VARCHAR || '?id=' || product_id::VARCHAR
      WHEN product_type = 'CreditCard' THEN 'compare.example/credit-cards/information/' || lower(replace(provider_name, ' ', '-')) || '/' || lower(replace(product_group_name, ' ', '-')) || '/' || product_group_id::VARCHAR || '?id=' || product_id::VARCHAR
      WHEN product_type = 'CarInsurance' THEN 'compare.example/insurance/car-insurance/' || lower(replace(provider_name, ' ', '-')) || '/' || lower(replace(product_group_name, ' ', '-')) || '/' || product_group_id::VARCHAR || '?id=' || product_id::VARCHAR
      WHEN product_type = 'HomeInsurance' THEN 'compare.example/insurance/home-insurance/' || lower(replace(provider_name, ' ', '-')) || '/' || lower(replace(product_group_name, ' ', '-')) || '/' || product_group_id::VARCHAR || '?id=' || product_id::VARCHAR
      WHEN product_type = 'TravelInsurance' THEN 'compare.example/insurance/travel-insurance/' || lower(replace(provider_name, ' ', '-')) || '/' || lower(replace(product_group_name, ' ', '-')) || '/' || product_group_id::VARCHAR || '?id=' || product_id::VARCHAR
      WHEN product_type = 'ShareAccount' THEN 'compare.example/share-trading/' || lower(replace(provider_name, ' ', '-')) || '/' || lower(replace(product_group_name, ' ', '-')) || '/' || product_group_id::VARCHAR || '?id=' || product_id::VARCHAR
      WHEN product_type = 'PrepaidTravelCard' THEN 'compare.example/travel-money/prepaid-travel-cards/' || lower(replace(provider_name, ' ', '-')) || '/' || lower(replace(product_group_name, ' ', '-')) || '/' || product_group_id::VARCHAR || '?id=' || product_id::VARCHAR
      WHEN product_type = 'MarginLoan' THEN 'compare.example/margin-loans/' || lower(replace(provider_name, ' ', '-')) || '/' || lower(replace(product_group_name, ' ', '-')) || '/' || product_group_id::VARCHAR || '?id=' || product_id::VARCHAR
      WHEN product_type = 'BusinessLoan' THEN 'compare.example/small-business/business-loans/information/' || lower(replace(provider_name, ' ', '-')) || '/' || lower(replace(product_group_name, ' ', '-')) || '/' || product_group_id::VARCHAR || '?id=' || product_id::VARCHAR
      WHEN product_type = 'PetInsurance' THEN 'compare.example/insurance/pet-insurance/' || lower(replace(provider_name, ' ', '-'))
      WHEN product_type = 'InternationalMoneyTransfer' THEN 'compare.example/international-money-transfer/resources/providers/' || lower(replace(provider_name, ' ', '-'))
      ELSE ' ' END AS url
  FROM product_master
)
SELECT DISTINCT CAST(c.updated_at AS DATE) AS updated_at, c.product_type, p.provider_name AS provider, p.product_name,
  c.field_name AS changes,
  replace(replace(regexp_replace(c.field_value, '--- ?', '', 'g'), chr(10), '; '), '''' || ';', '') AS new_value,
  c.scheduled_at, c.updated_at AS added_to_admin, TIMESTAMP '2026-06-20 09:00:00' AS run_timestamp,
  p.provider_id, p.product_group_id, p.product_group_name, c.product_id, deep.url AS product_page_link
FROM field_changes c
JOIN product_master p ON p.product_type = c.product_type AND p.product_id = c.product_id
JOIN deep ON deep.product_type = c.product_type AND deep.product_id = c.product_id
JOIN earning e ON e.product_type = c.product_type AND e.product_id = c.product_id
WHERE c.state = 'updated' AND c.updated_at > TIMESTAMP '2026-06-01' AND c.product_type NOT IN ('MppTab', 'Electricity') AND c.field_name <> 'gts'
  AND EXISTS (FROM listings_now l WHERE l.recency = 3 AND l.product_type = c.product_type
              AND l.provider IS NOT DISTINCT FROM p.provider_name AND l.product_name IS NOT DISTINCT FROM p.product_name)
